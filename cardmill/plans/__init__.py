"""Composed catalogue loads built from the operators."""
