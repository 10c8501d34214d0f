"""Readers for feeds and tables, and idempotent writers for results."""
