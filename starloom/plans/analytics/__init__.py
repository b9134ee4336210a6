"""User analytics queries."""
