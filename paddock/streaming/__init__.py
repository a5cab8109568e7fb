"""Incremental forms of the loading and standings jobs on Structured Streaming."""
