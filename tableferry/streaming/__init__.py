"""Structured Streaming jobs that keep target tables and status tables up to date."""
