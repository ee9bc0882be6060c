"""Batch write jobs: ingestion, refreshes, database loads and log maintenance."""
