"""Range partitioning: assign rows to ranges of roughly equal size without sorting them.

Range bounds are sampled, as in `repartitionByRange`, but are then fixed as literals, so a row maps to
the same range across query plans and retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, try_element_at, when

SortKey = list[int]
_SEED = 7


def build_sort_key(df: DataFrame, sort_columns: Sequence[str]) -> Column:
    """Combine integer and timestamp columns into an integer array with the same sort order."""
    dtypes = dict(df.dtypes)
    key_exprs = (
        f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
        for name in sort_columns
    )
    return expr(f"array({', '.join(key_exprs)})")


def sample_rows(df: DataFrame, row_count: int, sample_size: int) -> list[Row]:
    """Collect a uniform sample of about `sample_size` of the `row_count` rows, capped at twice that size."""
    sampled = df.sample(min(1.0, sample_size / max(1, row_count)), _SEED)
    return sampled.orderBy(F.hash(*df.columns)).limit(2 * sample_size).collect()


def compute_range_bounds(sample: Sequence[SortKey], num_ranges: int) -> list[SortKey]:
    """Return the lower bound of each range after the first, or fewer bounds if the sample has too few distinct keys."""
    sorted_keys = sorted({tuple(sort_key) for sort_key in sample})
    bound_indices = {
        len(sorted_keys) * i // num_ranges for i in range(1, num_ranges)
    } - {0}
    return [list(sorted_keys[index]) for index in sorted(bound_indices)]


def range_index(sort_key: Column, bounds: Sequence[SortKey]) -> Column:
    """Return the number of bounds less than or equal to `sort_key`, using binary search."""
    if not bounds:
        return lit(0)
    literals = (
        "array(" + ", ".join(f"{value}L" for value in bound) + ")" for bound in bounds
    )
    bounds_array = expr(f"array({', '.join(literals)})")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, index + step) <= sort_key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
