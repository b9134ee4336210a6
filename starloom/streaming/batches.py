"""Helpers for starting and stopping checkpointed streaming queries.

Every stream accepts a trigger `interval`. If it is set, e.g. to "1 minute", the query runs until stopped.
Otherwise the query processes the data that has arrived since its last run and then terminates.
"""

import math
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.runtime import default_settings, is_local

# Parquet has no min/max statistics for Spark's default INT96 timestamps, so time filters could not skip log files.
_STREAM_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_POLL_SECONDS = 0.1


class Batch(NamedTuple):
    """A micro-batch of `query`. Its `name` is stable across retries and unique across streams."""

    rows: DataFrame
    number: int
    name: str
    query: StreamingQuery


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config. State partitions are never coalesced, so local mode uses one per core, not 200."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STREAM_SETTINGS | local_settings if is_local(spark) else _STREAM_SETTINGS


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that saves its progress to `checkpoint` and resumes from it."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `handler`, which must be idempotent because a restart may replay the last batch."""
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(
            Batch(
                batch_df,
                batch_id,
                f"{query_id}-{batch_id:08d}",
                spark.streams.get(query_id),
            )
        )

    with default_settings(spark, _stream_settings(spark)):
        return start_stream(
            stream.writeStream.outputMode(output_mode).foreachBatch(on_batch),
            checkpoint,
            interval,
        )


def _await_batch(query: StreamingQuery) -> None:
    """Wait until the query commits its current batch, becomes idle or terminates."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while get_progress_timestamp() == initial_timestamp and not query.status[
        "message"
    ].startswith("Waiting"):
        if query.awaitTermination(_POLL_SECONDS):
            return


def await_streams(*queries: StreamingQuery, max_seconds: float | None = None) -> None:
    """Wait until all queries terminate, one fails or `max_seconds` elapses, then stop them all.

    On timeout, each query first commits its current batch, so even very short runs make progress on a backlog.
    """
    deadline = math.inf if max_seconds is None else time.monotonic() + max_seconds
    running = list(queries)
    try:
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
        for query in running:
            _await_batch(query)
            query.stop()
    finally:
        for query in queries:
            query.stop()
