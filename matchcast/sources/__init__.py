"""Readers and writers: the tables, season files as lines, and the Parquet sink."""
