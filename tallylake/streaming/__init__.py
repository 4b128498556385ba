"""Structured Streaming pipelines that incrementally update lake tables."""
