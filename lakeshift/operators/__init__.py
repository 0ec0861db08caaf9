"""Operators: unloads and the reports built on requests, runs, counters and the lake."""
