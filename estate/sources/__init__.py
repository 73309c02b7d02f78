"""Readers and writers: Parquet tables, delimited text, listings, JSON bundles, JDBC and report sinks."""
