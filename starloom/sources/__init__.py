"""Readers: Parquet tables, CSV, bulk-load text, XML documents, JDBC and file listings."""
