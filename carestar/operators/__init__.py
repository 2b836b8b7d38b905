"""Reusable table operators: keyed writes, surrogate keys, the forward as-of
lookup, constraint checks and parity comparisons. They take column names, so
they work on any tables."""
