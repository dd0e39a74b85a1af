"""Structured Streaming versions of the cleaning, dedup, windowed counting
and text ingest jobs."""
