"""Structured Streaming utilities for applying new files and rows to a table exactly once."""
