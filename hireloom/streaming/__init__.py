"""Structured Streaming jobs that incrementally update tables as the feed arrives."""
