"""Reusable relational steps built from DataFrame calls."""
