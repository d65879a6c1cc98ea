"""Structured Streaming jobs on the raw table feeds."""
