"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns and ignore all other columns,
regardless of name. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Empty input gives an empty result.
Intermediate tables are written under `spark.checkpoint.dir`, so executor loss causes delay but no data loss.
"""
