"""Structured Streaming jobs: post ingestion, live hourly post counts and the
poll-by-poll snapshot stream. They reuse the batch transforms unchanged."""
