"""Readers for input files and tables, and writers for reports and persisted tables."""
