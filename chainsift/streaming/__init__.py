"""Structured Streaming jobs that update tables incrementally as transfer files arrive."""
