"""Structured Streaming jobs over the landing-day event log."""
