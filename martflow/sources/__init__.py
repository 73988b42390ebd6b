"""Readers and writers: raw Parquet tables, lake layers, serving tables."""
