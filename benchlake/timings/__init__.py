"""Collect query timings from logs, then summarise and compare them across database revisions."""
