"""Column expressions for JSON, dates, keys, text and coordinates, based on built-in Spark functions."""
