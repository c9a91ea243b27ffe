"""Structured Streaming jobs that keep a target in sync with its source until cutover."""
