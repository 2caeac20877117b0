"""Readers and writers: fixed-schema tables, raw text formats, ingest jobs."""
