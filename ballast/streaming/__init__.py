"""Structured Streaming monitors with restartable state."""
