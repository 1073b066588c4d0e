"""Readers and writers: keyed Parquet tables, landed text, JDBC."""
