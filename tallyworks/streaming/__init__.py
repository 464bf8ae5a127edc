"""Incremental Structured Streaming jobs: each run processes the available data, writes the results and stops."""
