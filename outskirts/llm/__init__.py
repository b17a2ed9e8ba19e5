"""Text corpus preparation for language-model training: cleaning, scoring, mixing, packing and sharding.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Null text is treated as empty,
IDs may be null or duplicated, and empty input produces empty output. Operators that add columns to their input
overwrite existing columns of the same name; all other operators ignore extra columns.
"""
