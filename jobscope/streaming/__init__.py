"""Restartable Structured Streaming versions of the attribution jobs."""
