"""Match valid responses to their messages to measure publish latency and detect lost records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import is_within, millis_between
from starloom.model import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA, MESSAGE_ID_COLUMNS
from starloom.operators.keyed import first_per_key
from starloom.operators.messages import decode_user_records
from starloom.operators.sequences import following, hot_key_slices, scan
from starloom.operators.validation import filter_accepted, validate_responses
from starloom.runtime import cached, run_actions_concurrently
from starloom.sources.folders import Scratch
from starloom.sources.tables import BatchLog
from starloom.streaming.batches import Batch, start_batches
from starloom.streaming.repeats import DailyLog

# Sort key shared by responses and messages. On a timestamp tie the response sorts first, so the message matches it.
_ORDER_SCHEMA = {
    "time": "timestamp",
    "is_message": "boolean",
    "partition": "bigint",
    "number": "bigint",
}
_EVENT_SCHEMA = {"user_id": "string", **_ORDER_SCHEMA}
_RESPONSE_EVENT_SCHEMA = {
    "response_id": "bigint",
    "user_id": "string",
    "fetched_at": "timestamp",
}


def _match_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, {**_RESPONSE_EVENT_SCHEMA, **ARRIVAL_SCHEMA})


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return each valid response with its earliest matching message so far and `latency_ms`, or nulls if unmatched."""
    entries = (
        _match_log(spark, path).read().withColumn("is_unmatched", isnull("msg_offset"))
    )
    earliest_matches = first_per_key(
        entries, ["response_id"], ["is_unmatched", *ARRIVAL_COLUMNS]
    )
    latency = millis_between("fetched_at", "msg_timestamp").alias("latency_ms")
    return earliest_matches.select(
        *_RESPONSE_EVENT_SCHEMA, *MESSAGE_ID_COLUMNS, latency
    )


def _union_events(responses: DataFrame, messages: DataFrame) -> DataFrame:
    response_df = filter_accepted(validate_responses(responses)).selectExpr(
        "user_id", "fetched_at", "false", "0L", "response_id"
    )
    message_df = decode_user_records(messages).selectExpr(
        "user_id", "msg_timestamp", "true", *MESSAGE_ID_COLUMNS
    )
    return response_df.union(message_df).toDF("user_id", *_ORDER_SCHEMA)


def _changed_matches(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match responses to messages with an ordered scan, returning those that are new or whose first match is new."""
    order_by = list(_ORDER_SCHEMA)
    arrival = expr(
        "struct(time AS msg_timestamp, partition AS msg_partition, number AS msg_offset, is_new)"
    )
    message = when(col("is_message"), arrival)
    scanned_df = scan(
        events,
        "user_id",
        order_by,
        hot_key_slices(events, "user_id", order_by),
        next=following(message),
    )
    matched_df = scanned_df.withColumn(
        "sent", when(is_within("time", "next.msg_timestamp", max_delay), col("next"))
    )
    changed_df = matched_df.filter("NOT is_message AND (is_new OR sent.is_new)")
    return changed_df.selectExpr(
        "number AS response_id", "user_id", "time AS fetched_at", "sent.*"
    )


def start_delivery_matching(
    responses: DataFrame,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    max_delay: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Match each valid response to its user's first message within `max_delay`; see `read_deliveries`.

    A stream-stream join would produce every response-message pair for a hot user, delay unmatched
    responses and drop late rows. Instead, both sides are logged as events with a narrow schema, and
    each batch recomputes the matches that it can affect.
    """
    spark = responses.sparkSession
    event_log = DailyLog(spark, f"{checkpoint}/events", _EVENT_SCHEMA, "time")
    match_log = _match_log(spark, path)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as new_df, Scratch(spark) as scratch:
            history_df = event_log.near(
                new_df, batch.name, ["user_id"], max_delay
            ).withColumn("is_new", lit(False))
            grouped_events = (
                new_df.withColumn("is_new", lit(True))
                .unionByName(history_df)
                .groupBy(*_EVENT_SCHEMA)
            )
            events = scratch.stage(grouped_events.agg(F.max("is_new").alias("is_new")))
            run_actions_concurrently(
                spark,
                lambda: match_log.append(
                    _changed_matches(events, max_delay), batch.name
                ),
                lambda: event_log.append(new_df, batch.name),
            )

    return start_batches(
        _union_events(responses, messages), process_batch, checkpoint, interval
    )
