"""Predefined queries over a saved `Dataset`. Each takes `(spark, data_dir)` and returns a DataFrame.

The dataset is never modified. Queries that load or rewrite tables write to a new directory under
`spark.checkpoint.dir` and read their result back from there. If a query can be expressed in SQL,
the equivalent SQL file is stored next to it, and the tests compare the two results.
"""
