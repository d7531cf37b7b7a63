"""Structured Streaming jobs: raw archive, stateful dedup, scoring and sinks."""
