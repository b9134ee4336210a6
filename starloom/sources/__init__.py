"""Data sources and sinks: folders, topics, warehouses and databases."""
