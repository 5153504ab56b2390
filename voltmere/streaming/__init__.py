"""Structured Streaming jobs that incrementally update tables as sample files arrive."""
