"""Queries that audit and maintain the warehouse."""
