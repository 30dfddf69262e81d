"""Structured Streaming jobs that keep the warehouse current as landing rows arrive."""
