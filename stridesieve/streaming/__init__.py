"""Structured Streaming jobs that read the feeds from landing directories."""
