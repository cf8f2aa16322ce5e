"""Structured Streaming jobs that keep lot and stock tables current."""
