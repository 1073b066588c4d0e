"""Structured Streaming jobs that keep keyed tables current from live feeds."""
