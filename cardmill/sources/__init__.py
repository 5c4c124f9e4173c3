"""Readers and writers: raw input tables, nested feeds and catalogue folders."""
