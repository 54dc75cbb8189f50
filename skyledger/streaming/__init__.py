"""Structured Streaming jobs that incrementally update tables as ticket and flight files arrive."""
