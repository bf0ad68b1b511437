"""Readers and writers: input tables, raw documents, staged CSV and Parquet layouts."""
