"""Reusable DataFrame operators: column alignment, dedup, statistics, checks."""
