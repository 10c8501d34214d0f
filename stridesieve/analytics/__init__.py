"""Summaries of the validated and curated signals."""
