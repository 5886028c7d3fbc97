"""Structured Streaming jobs that read files from a landing folder."""
