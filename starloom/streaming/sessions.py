"""Sessionization of messages by topic partition. Gaps between sessions indicate producer outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import is_within, time_bucket, utc_date
from starloom.model import ARRIVAL_COLUMNS
from starloom.sources.parts import PartitionedTable
from starloom.streaming.batches import Batch, start_batches
from starloom.streaming.repeats import DailyLog, merge_into_partitions

SESSION_GAP = timedelta(minutes=5)


def _daily_sessions_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of sessions, which are split at UTC midnight so each day can be rewritten independently."""
    interval_schema = {
        "msg_partition": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
    }
    return PartitionedTable(
        spark,
        path,
        {**interval_schema, "messages": "bigint", "value_bytes": "bigint"},
        utc_date("session_start"),
    )


def read_sessions(
    spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session's start time, end time, message count and total bytes."""
    return _merge_intervals(_daily_sessions_table(spark, path).read(), gap)


def _aggregate_intervals(intervals_df: DataFrame, *extra_keys: Column) -> DataFrame:
    totals_df = intervals_df.groupBy(
        "msg_partition", struct("group", *extra_keys).alias("group")
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    return totals_df.drop("group")


def _merge_intervals(
    intervals_df: DataFrame, gap: timedelta, *extra_keys: Column
) -> DataFrame:
    """Merge intervals that are at most `gap` apart, grouped by topic partition and `extra_keys`."""
    window = Window.partitionBy("msg_partition", *extra_keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "follows_silence", ~is_within(max_previous_end, "session_start", gap)
    )
    return _aggregate_intervals(
        flagged_df.withColumn("group", count_if("follows_silence").over(window)),
        *extra_keys,
    )


def extend_sessions(
    sessions_df: DataFrame, message_intervals_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Add single-message intervals to the daily sessions, merging same-day intervals at most `gap` apart.

    Spark's session windows would sort all of a topic partition's messages in one task. Instead, messages are
    pre-aggregated into time buckets of width `gap`, since messages in one bucket always share a session. The window
    therefore sorts at most two rows per bucket, regardless of the partition's traffic.
    """
    day = utc_date("session_start")
    buckets_df = _aggregate_intervals(
        message_intervals_df.withColumn("group", time_bucket("session_start", gap)), day
    )
    return _merge_intervals(sessions_df.unionByName(buckets_df), gap, day)


def start_activity_sessions(
    messages_df: DataFrame,
    path: str,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the table read by `read_sessions`.

    The table is tied to this checkpoint. Open sessions are included, and a late message may merge two sessions.
    """
    spark = messages_df.sparkSession
    arrivals_df = messages_df.selectExpr(
        *ARRIVAL_COLUMNS, "bigint(zeroifnull(length(msg_value))) AS value_bytes"
    )
    table = _daily_sessions_table(spark, path)
    dedup_log = DailyLog(spark, f"{checkpoint}/arrivals", dict(arrivals_df.dtypes))

    def process_batch(batch: Batch) -> None:
        with dedup_log.adding(batch.rows, batch.name, ARRIVAL_COLUMNS) as new_df:
            bound_exprs = (
                "msg_timestamp AS session_start",
                "msg_timestamp AS session_end",
            )
            message_intervals_df = new_df.selectExpr(
                "*", *bound_exprs, "1L AS messages"
            )
            merge_into_partitions(
                table,
                batch,
                message_intervals_df,
                lambda sessions_df: extend_sessions(
                    sessions_df, message_intervals_df, gap
                ),
            )

    return start_batches(arrivals_df, process_batch, checkpoint, interval)
