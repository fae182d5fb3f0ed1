"""Batch and streaming sources: Parquet tables, delimited text, JDBC tables and message streams."""
