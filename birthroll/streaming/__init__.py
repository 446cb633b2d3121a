"""Structured Streaming jobs that update stored tables as new data arrives."""
