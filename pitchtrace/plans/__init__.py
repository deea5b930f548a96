"""End-to-end jobs: ingest, analytics and reports over a folder of Parquet tables."""
