"""Streaming counts of profile messages and users by hour and nationality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import time_bucket_start, utc_date
from starloom.model import MESSAGE_ID_COLUMNS
from starloom.operators.messages import decode_user_records
from starloom.sources.parts import PartitionedTable
from starloom.streaming.batches import Batch, start_batches
from starloom.streaming.repeats import DailyLog, merge_into_partitions

_WINDOW_SCHEMA = {"window_start": "timestamp", "nationality": "string"}
_TOTALS = ("messages", "users", "ages", "age_sum")


def signup_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of message counts, distinct users and mean age by UTC hour and nationality.

    The table also stores the count and sum used to compute the mean.
    """
    schema = {
        **_WINDOW_SCHEMA,
        **dict.fromkeys(_TOTALS, "bigint"),
        "mean_age": "double",
    }
    return PartitionedTable(spark, path, schema, utc_date("window_start"))


def _explode_dedup_keys(messages_df: DataFrame) -> DataFrame:
    """Emit two deduplication keys per delivery, scoped to its window: the message ID and the user ID."""
    records_df = decode_user_records(messages_df, ["nationality", "age"])
    message_id = f"concat_ws(':', {', '.join(MESSAGE_ID_COLUMNS)})"
    return records_df.withColumn(
        "window_start", time_bucket_start("msg_timestamp", timedelta(hours=1))
    ).selectExpr(
        *_WINDOW_SCHEMA,
        f"stack(2, false, {message_id}, age, true, user_id, NULL) AS (is_user, mark, age)",
    )


def _update_totals(totals_df: DataFrame, new_keys_df: DataFrame) -> DataFrame:
    increments_df = new_keys_df.selectExpr(
        *_WINDOW_SCHEMA,
        "int(NOT is_user)",
        "int(is_user)",
        "int(age IS NOT NULL)",
        "age",
    )
    grouped = (
        totals_df.select(*_WINDOW_SCHEMA, *_TOTALS)
        .union(increments_df)
        .groupBy(*_WINDOW_SCHEMA)
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _TOTALS)).selectExpr(
        "*", "age_sum / ages AS mean_age"
    )


def start_signup_windows(
    messages_df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains `signup_table`. The table is tied to this checkpoint.

    Messages and users are deduplicated per window, so a redelivered message or a user with several messages in an
    hour counts once. A message is counted in its event-time window no matter how late it arrives.
    Each batch reads and rewrites only the date partitions it has messages for.
    """
    spark = messages_df.sparkSession
    keys_df = _explode_dedup_keys(messages_df)
    table = signup_table(spark, path)
    dedup_log = DailyLog(
        spark, f"{checkpoint}/marks", dict(keys_df.dtypes), "window_start"
    )

    def process_batch(batch: Batch) -> None:
        with dedup_log.adding(
            batch.rows, batch.name, [*_WINDOW_SCHEMA, "is_user", "mark"]
        ) as new_keys_df:
            merge_into_partitions(
                table,
                batch,
                new_keys_df,
                lambda totals_df: _update_totals(totals_df, new_keys_df),
            )

    return start_batches(keys_df, process_batch, checkpoint, interval)
