"""Readers and writers: Parquet tables, raw CSV files, JDBC and request bodies."""
