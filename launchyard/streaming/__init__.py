"""Streaming jobs that incrementally update tables as pages, records and launches arrive."""
