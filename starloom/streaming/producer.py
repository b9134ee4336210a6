"""The producer, which validates landed API responses and publishes them to the topic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from starloom.model import REJECT_SCHEMA
from starloom.operators.messages import encode_message
from starloom.operators.validation import (
    Rule,
    filter_accepted,
    validate_responses,
    rejected,
)
from starloom.runtime import cached, run_actions_concurrently
from starloom.sources.tables import BatchLog
from starloom.sources.topics import Topic
from starloom.streaming.batches import Batch, start_batches
from starloom.streaming.ledger import Counts, BatchMetricsLog


def reject_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of responses rejected by the producer, each with its reject reason."""
    return BatchLog(spark, path, REJECT_SCHEMA)


def start_producer(
    responses: DataFrame,
    topic: Topic,
    rejects_path: str,
    checkpoint: str,
    as_of: date | None = None,
    interval: str | None = None,
    rules: Sequence[Rule] | None = None,
    metrics: BatchMetricsLog | None = None,
) -> StreamingQuery:
    """Publish the first profile of each valid response, and write invalid responses to `reject_log`.

    Rejects retain all response columns, so replaying them through a producer after `rules` change publishes
    each newly valid response once. If given, `metrics` records each batch's counts by reject reason.
    """
    spark = responses.sparkSession
    rejects = reject_log(spark, rejects_path)
    is_valid = isnull("reject_reason")
    routed_df = validate_responses(responses, as_of, rules).withColumns(
        {
            "msg_value": when(is_valid, encode_message()),
            "body": when(~is_valid, col("body")),
        }
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as validated_df:
            messages = filter_accepted(validated_df).selectExpr(
                "response_id AS source_id", "msg_value"
            )
            run_actions_concurrently(
                spark,
                lambda: topic.publish(messages, batch.name),
                lambda: rejects.append(rejected(validated_df), batch.name),
            )
            if metrics:
                counts = validated_df.groupBy("reject_reason").count().collect()
                metrics.record(
                    batch,
                    Counts(
                        {
                            ("topic", reason or "published"): count
                            for reason, count in counts
                        }
                    ),
                )

    return start_batches(
        routed_df.select(*REJECT_SCHEMA, "msg_value"),
        process_batch,
        checkpoint,
        interval,
    )
