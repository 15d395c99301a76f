"""Incremental jobs over landing batches and Structured Streaming jobs over landing files."""
