"""Queries that run each pipeline step in isolation to inspect its output on real data."""
