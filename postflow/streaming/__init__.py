"""Structured Streaming jobs: running counts with snapshot, history and console sinks."""
