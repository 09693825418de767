"""Structured Streaming jobs that incrementally update tables as pages, batches and rows arrive."""
