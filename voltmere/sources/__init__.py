"""Readers and writers: Parquet, CSV, JDBC, file listings and the catalog."""
