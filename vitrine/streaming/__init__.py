"""Incremental jobs: bronze ingestion and change-stream maintenance of current state."""
