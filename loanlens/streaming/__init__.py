"""Structured Streaming versions of the feed jobs, with checkpointed, idempotent sinks."""
