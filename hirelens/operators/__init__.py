"""Reusable operators: keep-first, top-k, distribution statistics, positions, page extraction."""
