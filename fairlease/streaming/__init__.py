"""Streaming jobs that incrementally update tables as pages and listings arrive."""
