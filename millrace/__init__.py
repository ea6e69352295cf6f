"""Millrace: load staged CSV and JSON files into Spark tables, transform them and build reports."""

__version__ = "0.1.0"
