"""Structured Streaming versions of the running reports."""
