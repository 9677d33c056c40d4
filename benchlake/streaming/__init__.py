"""Structured Streaming jobs that process a landing folder with exactly-once semantics across restarts."""
