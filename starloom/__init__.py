"""Load a feed of nested JSON user profiles into a star schema warehouse with Spark."""

__version__ = "0.2.0"
