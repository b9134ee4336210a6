"""Deduplication for exactly-once counts despite message redelivery and batch replay after a restart.

Spark's `dropDuplicates` must either keep unbounded state or drop rows that arrive behind the watermark. This module
instead records processed rows in a Parquet log, and each batch reads only the date partitions it needs. This is
exact for arbitrarily late data, keeps no state on the executors, and collapses duplicates before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence, timestamp_micros, unix_micros

from starloom.functions.dates import utc_date
from starloom.operators.skew import prefilter_by_keys
from starloom.runtime import cached
from starloom.sources.folders import Scratch
from starloom.sources.parts import PartitionedLog, PartitionedTable
from starloom.sources.tables import should_prefilter, empty_df
from starloom.streaming.batches import Batch


class DailyLog(PartitionedLog):
    """A log partitioned by the UTC date of its `time` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: dict[str, str],
        time: str = "msg_timestamp",
    ):
        super().__init__(spark, path, schema, utc_date(time))
        self.time = time

    def near(
        self,
        df: DataFrame,
        batch_name: str,
        key_columns: Sequence[str],
        margin: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return rows from earlier batches that share a key with `df` and fall within `margin` of its timestamps.

        The result may also include non-matching rows. `df` should be cached.
        """
        if not self.folder.exists():
            return empty_df(self.spark, self.schema)
        micros = unix_micros(self.time)
        margin_micros = margin // timedelta(microseconds=1)
        day = explode(
            sequence(
                *(
                    utc_date(timestamp_micros(micros + offset))
                    for offset in (-margin_micros, margin_micros)
                )
            )
        )
        event_days_df = df.select(micros.alias("micros"), day.alias("day"))
        days, min_micros, max_micros = event_days_df.selectExpr(
            "collect_set(string(day))", "min(micros)", "max(micros)"
        ).first()
        if not days:
            return empty_df(self.spark, self.schema)
        time_filter = f"{self.time} BETWEEN timestamp_micros({min_micros - margin_micros}) AND timestamp_micros({max_micros + margin_micros})"
        logged_df = self.read_before(batch_name, days).filter(time_filter)
        return (
            prefilter_by_keys(logged_df, df, key_columns)
            if should_prefilter(self.size_in_bytes(days))
            else logged_df
        )

    def unseen(
        self, df: DataFrame, batch_name: str, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Return the distinct rows of `df` that no earlier batch has logged.

        Rows are matched on `dedup_keys` with null-safe equality. The keys must include the time column,
        and `df` should be cached.
        """
        logged_df = self.near(df, batch_name, dedup_keys).selectExpr(
            *(f"{name} AS _{name}" for name in dedup_keys)
        )
        is_duplicate = expr(
            " AND ".join(f"{name} <=> _{name}" for name in reversed(dedup_keys))
        )
        return df.distinct().join(logged_df, is_duplicate, "left_anti")

    @contextmanager
    def adding(
        self, df: DataFrame, batch_name: str, dedup_keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Append the `unseen` rows to the log and yield them. The result is valid only inside the `with` block."""
        with Scratch(self.spark) as scratch:
            with cached(df):
                new_df = scratch.stage(self.unseen(df, batch_name, dedup_keys))
            self.append(new_df, batch_name)
            yield new_df


def merge_into_partitions(
    table: PartitionedTable,
    batch: Batch,
    new_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `new_df` with `merge_fn` applied to their pre-batch contents."""
    if table.folder.settle("stream", batch.query.id) != batch.query.id:
        raise RuntimeError(f"{table.folder.path} was not written under this checkpoint")
    table.replace_parts(
        merge_fn(table.read_before(batch.name, table.parts_of(new_df))), batch.name
    )
