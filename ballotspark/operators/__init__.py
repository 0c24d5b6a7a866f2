"""Reusable DataFrame operators: flattening, ranking, lookups, de-duplication."""
