"""Archive topic messages to tables, either in full or from a consumer's committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import utc_date
from starloom.model import ARRIVAL_COLUMNS, TOPIC_SCHEMA
from starloom.operators.messages import decode_messages, filter_from_committed_offsets
from starloom.runtime import cached
from starloom.sources.tables import read_parquet
from starloom.streaming.batches import Batch, start_batches, start_stream
from starloom.streaming.repeats import DailyLog


def start_archive(
    messages: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append every raw message to a table partitioned by UTC date, to preserve it beyond topic retention."""
    archive_df = messages.select(
        *TOPIC_SCHEMA, utc_date("msg_timestamp").alias("msg_day")
    )
    writer = (
        archive_df.writeStream.format("parquet")
        .partitionBy("msg_day")
        .option("path", path)
    )
    return start_stream(writer, checkpoint, interval)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the batches committed by `start_archive`."""
    return read_parquet(spark, path, {**TOPIC_SCHEMA, "msg_day": "date"})


def received_log(spark: SparkSession, path: str) -> DailyLog:
    """Return the log of messages received by a resumed consumer, each with its partition's starting offset."""
    return DailyLog(
        spark, path, {**TOPIC_SCHEMA, "user_id": "string", "start_offset": "bigint"}
    )


def start_resumed_reader(
    messages: DataFrame,
    committed_offsets: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Resume from another consumer's `committed_offsets` and store each unread message exactly once.

    Partitions with no committed offset are read in full. If an offset is gone, reading resumes at the next one.
    With Kafka, subscribe through `KafkaTopic.starting_at` to avoid fetching messages that were already consumed.
    """
    log = received_log(messages.sparkSession, path)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as unread_df:
            log.append(
                decode_messages(
                    log.unseen(unread_df, batch.name, ARRIVAL_COLUMNS), ["user_id"]
                ),
                batch.name,
            )

    return start_batches(
        filter_from_committed_offsets(messages, committed_offsets),
        process_batch,
        checkpoint,
        interval,
    )
