"""Queries over topic messages."""
