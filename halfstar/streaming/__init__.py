"""Streaming jobs that incrementally update stored results as new ratings arrive."""
