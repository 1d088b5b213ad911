"""Structured Streaming jobs that incrementally update warehouse tables as source data lands."""
