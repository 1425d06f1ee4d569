"""Structured Streaming jobs that update warehouse tables as files and data drops arrive."""
