"""Readers and writers: Parquet tables, file streams, JDBC, message topics, delimited files."""
