"""Structured Streaming jobs: incremental silver upserts and change logs."""
