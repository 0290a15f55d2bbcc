"""Readers and writers: Parquet tables, CSV edges, landed payloads and versioned tables."""
