"""Readers and writers: Parquet tables, text dumps, published outputs and stored models."""
