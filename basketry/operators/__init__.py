"""Reusable DataFrame operators: nested items, latest row per key, ranking, checks."""
