"""Incremental jobs on Structured Streaming: daily totals and station state as data arrives."""
