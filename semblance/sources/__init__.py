"""Readers and writers for tables, raw files, IDX files and PNG images."""
