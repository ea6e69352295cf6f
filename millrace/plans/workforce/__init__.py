"""Workforce pipeline: load staged employee CSV files into raw, refined and report tables."""
