"""Profile change history derived from each user's messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from starloom.model import ARRIVAL_COLUMNS, MESSAGE_ID_COLUMNS
from starloom.operators.messages import decode_user_records
from starloom.operators.sequences import (
    count_after,
    count_before,
    following,
    hot_key_slices,
    previous,
    scan,
)
from starloom.sources.folders import stage
from starloom.sources.tables import VersionedTable

ADDRESS = ("street", "city", "state", "country", "postcode")
TRACKED_FIELDS = (
    "gender",
    "nationality",
    *ADDRESS,
    "phone",
    "cell",
    "email",
    "username",
)


def _user_timelines(
    messages_df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return each user's distinct messages with `fields` in a `sent` struct, and the slice expression for `scan`."""
    records_df = decode_user_records(messages_df, fields).distinct()
    timelines_df = stage(
        records_df.select("user_id", *ARRIVAL_COLUMNS, struct(*fields).alias("sent"))
    )
    return timelines_df, hot_key_slices(timelines_df, "user_id", ARRIVAL_COLUMNS)


def address_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table for the output of `address_periods`."""
    period_schema = {
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "messages": "bigint",
    }
    address_schema = dict.fromkeys(ADDRESS, "string")
    return VersionedTable(
        spark,
        path,
        {
            "user_id": "string",
            "address_version": "int",
            **address_schema,
            **period_schema,
        },
    )


def address_periods(messages_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history.

    A user's consecutive messages with the same address become one row with a version number and validity period.
    """
    timelines_df, slice_expr = _user_timelines(messages_df, ADDRESS)
    with_previous_df = scan(
        timelines_df,
        "user_id",
        ARRIVAL_COLUMNS,
        slice_expr,
        before=previous("sent"),
        later=count_after(),
    )
    changes_df = stage(
        with_previous_df.filter("sent IS DISTINCT FROM before").drop("before")
    )
    next_change = following(struct("msg_timestamp", "later"))
    return scan(
        changes_df,
        "user_id",
        ARRIVAL_COLUMNS,
        slice_expr,
        earlier_moves=count_before(),
        next=next_change,
    ).selectExpr(
        "user_id",
        "int(earlier_moves + 1) AS address_version",
        "sent.*",
        "msg_timestamp AS valid_from",
        "next.msg_timestamp AS valid_to",
        "next IS NULL AS is_current",
        "later - coalesce(next.later, -1) AS messages",
    )


def field_changes(
    messages_df: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per string field that changed between a user's consecutive messages."""
    timelines_df, slice_expr = _user_timelines(messages_df, fields)
    with_previous_df = scan(
        timelines_df, "user_id", ARRIVAL_COLUMNS, slice_expr, before=previous("sent")
    )
    stack_args = ", ".join(f"'{name}', before.{name}, sent.{name}" for name in fields)
    unpivoted_df = with_previous_df.filter(
        "before IS NOT NULL AND sent IS DISTINCT FROM before"
    ).selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    return unpivoted_df.filter("old_value IS DISTINCT FROM new_value").selectExpr(
        *MESSAGE_ID_COLUMNS,
        "field_name",
        "user_id",
        "msg_timestamp AS changed_at",
        "old_value",
        "new_value",
    )
