"""Topic partition health: offset gaps, late arrivals and consumer lag.

A skewed partition may hold most messages, so these reports avoid sorting a whole partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from starloom.functions.dates import millis_between
from starloom.model import ARRIVAL_COLUMNS
from starloom.operators.messages import latest_committed_offsets, with_start_offsets
from starloom.operators.sequences import (
    Running,
    counter_slices,
    max_before,
    previous,
    scan,
)


def _scan_by_partition(messages: DataFrame, **running_cols: Running) -> DataFrame:
    arrivals = messages.select(*ARRIVAL_COLUMNS).distinct()
    return scan(
        arrivals,
        "msg_partition",
        ["msg_offset"],
        counter_slices("msg_offset"),
        **running_cols,
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    with_previous = _scan_by_partition(
        messages, lower=previous(struct("msg_offset", "msg_timestamp"))
    )
    return with_previous.filter("msg_offset - 1 > lower.msg_offset").selectExpr(
        "msg_partition",
        "lower.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - lower.msg_offset - 1 AS missing_offsets",
        "lower.msg_timestamp AS time_before",
        "msg_timestamp AS time_after",
    )


def find_late_arrivals(messages: DataFrame) -> DataFrame:
    """Find messages timestamped earlier than a preceding message in their partition, and report their lateness."""
    late_messages = _scan_by_partition(
        messages, newest_before=max_before("msg_timestamp")
    ).filter("msg_timestamp < newest_before")
    lateness = millis_between("msg_timestamp", "newest_before").alias("lateness_ms")
    return late_messages.select(
        "msg_partition", "msg_offset", "msg_timestamp", "newest_before", lateness
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per partition since the last commit, including the number of lost offsets."""
    message_sizes = messages.selectExpr(
        *ARRIVAL_COLUMNS, "length(msg_value) AS size"
    ).distinct()
    unread_filter = "FILTER (WHERE start_offset IS NULL OR msg_offset >= start_offset)"
    totals = (
        with_start_offsets(message_sizes, commits)
        .groupBy("msg_partition")
        .agg(
            expr("min(msg_offset) AS oldest_offset"),
            expr("max(msg_offset) + 1 AS end_offset"),
            expr(f"count(*) {unread_filter} AS unread"),
            expr(f"sum(size) {unread_filter} AS unread_size"),
            expr(f"min(msg_timestamp) {unread_filter} AS oldest_unread"),
        )
    )
    return totals.join(
        latest_committed_offsets(commits), "msg_partition", "full"
    ).selectExpr(
        "msg_partition",
        "start_offset AS committed_offset",
        "end_offset",
        "zeroifnull(unread) AS unread_messages",
        "zeroifnull(unread_size) AS unread_bytes",
        "greatest(0, end_offset - coalesce(start_offset, oldest_offset) - unread) AS lost_offsets",
        "oldest_unread",
    )
