"""Predefined jobs for a data directory of shop payments, machine readings and incoming CSV files.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an ``output_dir``,
where they overwrite their own subdirectory or, for streams and merges, update it incrementally. Without one,
they write to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent queries in DuckDB SQL.
"""
