"""Readers and writers: Parquet tables, query CSV files, result files, corpora, run tables."""
