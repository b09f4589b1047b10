"""Reusable DataFrame operators: quality checks, ranking, matching, graphs, sketches."""
