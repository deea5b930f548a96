"""Readers and writers: Parquet tables, the manifest, raw tracking lines and match documents."""
