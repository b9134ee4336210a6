"""Spark runtime helpers: caching, concurrent actions and scoped settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Profiles are mostly IDs and digests, so compressing them in the cache costs as much as parsing them.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session for the duration of the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block.

    Lineage is preserved, so partitions can be recomputed after an executor failure.
    """
    try:
        with default_settings(rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
            rows.persist().selectExpr("1").write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `action` to a small number of items concurrently, so that their Spark jobs share the cluster.

    Waits for all calls to finish before raising the first failure. Threads inherit the caller's job group,
    so stopping a stream also cancels its current batch's writes.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently[R](
    spark: SparkSession, *actions: Callable[[], R]
) -> list[R]:
    """Run a small number of independent actions concurrently. See `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
