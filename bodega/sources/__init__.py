"""Readers and writers: Parquet tables, CSV, delimited feeds, JDBC, snapshots."""
