"""Structured Streaming jobs that incrementally update events, statistics and rankings as files arrive."""
