"""Streaming jobs: requests, run events, counters and source rows as they arrive."""
