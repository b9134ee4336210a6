"""Deduplicate and upsert by key. Partial aggregation means a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def _pick_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    agg_expr = expr(
        f"{agg_name}(struct({value_cols}), struct({', '.join(order_by)})) AS _row"
    )
    return df.groupBy(*key_cols).agg(agg_expr).selectExpr(*key_cols, "_row.*")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the `order_by` columns."""
    return _pick_per_key(df, key_cols, order_by, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the `order_by` columns. Nulls sort first."""
    return _pick_per_key(df, key_cols, order_by, "max_by")


def upsert(
    current: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `current`, replacing matched rows and inserting the rest. Key matching is null-safe."""
    unioned = current.withColumn("_is_change", lit(False)).unionByName(
        changes.withColumn("_is_change", lit(True))
    )
    return last_per_key(unioned, key_cols, ["_is_change"]).drop("_is_change")
