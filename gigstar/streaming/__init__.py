"""Structured Streaming ingest of job records into the earnings fact."""
