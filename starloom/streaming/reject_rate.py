"""Track the producer's reject rate over sliding windows and flag windows that reach an alert threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.keyed import upsert
from starloom.operators.validation import validate_responses
from starloom.sources.tables import VersionedTable
from starloom.streaming.batches import Batch, start_batches


def reject_rate_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of response and reject counts per sliding window, with an alert flag."""
    window = {"window_start": "timestamp", "window_end": "timestamp"}
    counts = dict.fromkeys(("responses", "rejected", "malformed"), "bigint")
    return VersionedTable(
        spark,
        path,
        {**window, **counts, "reject_rate": "double", "is_alert": "boolean"},
    )


def start_reject_rate(
    responses: DataFrame,
    path: str,
    checkpoint: str,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
    alert_threshold: float = 0.25,
    alert_min_responses: int = 10,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `reject_rate_table`, flagging windows that reach both `alert_min_responses` and `alert_threshold`.

    State is three counts per window, regardless of volume. By default it is never evicted, so late responses are
    always counted. Setting `max_lateness`, e.g. to "3 days", adds a watermark that closes older windows.
    """
    table = reject_rate_table(responses.sparkSession, path)
    validated_df = validate_responses(responses).select("fetched_at", "reject_reason")
    if max_lateness:
        validated_df = validated_df.withWatermark("fetched_at", max_lateness)
    totals = validated_df.groupBy(
        F.window("fetched_at", window_duration, slide_duration)
    ).agg(
        count("*").alias("responses"),
        count("reject_reason").alias("rejected"),
        count_if(col("reject_reason") == "malformed_response").alias("malformed"),
    )
    rates = totals.selectExpr(
        "*",
        "window.start AS window_start",
        "window.end AS window_end",
        "rejected / responses AS reject_rate",
        f"responses >= {alert_min_responses} AND rejected >= {alert_threshold} * responses AS is_alert",
    )

    def upsert_batch(batch: Batch) -> None:
        table.replace(upsert(table.read(), batch.rows, ["window_start"]))

    return start_batches(
        rates.select(*table.schema),
        upsert_batch,
        checkpoint,
        interval,
        output_mode="update",
    )
