"""Structured Streaming jobs that incrementally update warehouse tables as new data arrives."""
