"""Structured Streaming jobs that clean, count and ingest feeds as files arrive."""
