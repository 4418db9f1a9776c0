"""Structured Streaming versions of the catalogue reports."""
