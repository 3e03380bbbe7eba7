"""Structured Streaming jobs: cleaned ingestion of arriving rows, CSV extract
ingestion, and running class counts and model metrics, each checkpointed so
that a restart neither loses nor repeats a row."""
