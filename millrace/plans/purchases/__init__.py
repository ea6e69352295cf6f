"""Purchases pipeline: flatten staged JSON arrays to one row per purchase and build reports."""
