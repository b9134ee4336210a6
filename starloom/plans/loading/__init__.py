"""Queries that load data into the topic, a warehouse or a database."""
