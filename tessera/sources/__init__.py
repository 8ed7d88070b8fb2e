"""Readers: stored tables, CSV and JSON files, and file listings."""
