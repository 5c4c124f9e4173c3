"""Structured Streaming versions of the catalogue loads."""
