"""Optimizer barriers that prevent predicate pushdown.

Catalyst pushes a filter below a projection by inlining each column's full expression into the filter. For
parsed JSON that means one parse per condition, and a filter on two dozen fields of one struct makes constraint
inference run for minutes. Filters on generator output are not pushed down, so these helpers use single-row generators.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use with `withColumn`."""
    return explode(array(column))


def expand_struct(struct_column: Column) -> Column:
    """Expand a struct's fields into columns, which are all null for a null struct. Use with `select`."""
    return inline(array(struct_column))
