"""Structured Streaming: continuous, exactly-once tick ingest from a landing folder."""
