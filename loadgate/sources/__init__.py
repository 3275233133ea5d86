"""Readers and writers for delimited files, directories of Parquet tables and the warehouse."""
