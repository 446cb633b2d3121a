"""Readers and writers: Parquet tables, stores, archives, feed files, text exports and JDBC."""
