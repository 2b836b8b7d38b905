"""Structured Streaming versions of the two change feeds."""
