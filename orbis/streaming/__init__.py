"""Structured Streaming and incremental batch jobs with restart-safe state."""
