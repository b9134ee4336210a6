"""Queries that replay the feed through the streaming monitors."""
