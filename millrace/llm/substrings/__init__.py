"""Substring deduplication using a distributed suffix array. The entry point is `dedup`."""
