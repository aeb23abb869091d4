"""Readers and writers: trip archives, trip CSVs, the Parquet lake, the fact table."""
