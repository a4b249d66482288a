"""Structured Streaming jobs with checkpointed, exactly-once or idempotent sinks."""
