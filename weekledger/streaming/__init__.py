"""Structured Streaming jobs that keep the warehouse and its live views up to date."""
