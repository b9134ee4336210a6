"""Queries over the landed API responses."""
