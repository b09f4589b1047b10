"""Queries over the landed booking and search feeds, one function per result."""
