"""Structured Streaming jobs over received files."""
