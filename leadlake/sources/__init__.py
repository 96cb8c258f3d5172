"""Readers and writers for CSV directories, Parquet tables, the catalog and the delivery archive."""
