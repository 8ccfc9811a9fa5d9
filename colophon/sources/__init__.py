"""Readers and writers for dumps, article stores and published tables."""
