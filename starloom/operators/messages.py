"""The wire format of the topic: one flat UTF-8 JSON object per profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, max_by

from starloom.functions.json_text import strict_int, to_json_object
from starloom.model import ARRIVAL_COLUMNS, MESSAGE_SCHEMA, PROFILE_FIELDS
from starloom.operators.documents import with_parsed_fields
from starloom.operators.skew import fits_broadcast

_MAX_SCAN_FILTERS = 256


def encode_message() -> Column:
    """Serialize the 28 fields of a flat profile as a binary JSON message value."""
    return to_json_object(PROFILE_FIELDS).cast("binary")


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return expr(f"try_validate_utf8(CAST({column} AS string))")


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Parse `fields` from each `msg_value` into columns, without dropping or failing on any message.

    All fields are null if the value is not exactly one JSON object. If an integer field is not a valid
    32-bit integer, only that field is null. Requesting fewer fields makes parsing cheaper.
    """
    int_fields = [name for name in fields if MESSAGE_SCHEMA[name] == "int"]
    schema = {name: "variant" if name in int_fields else "string" for name in fields}
    decoded = with_parsed_fields(messages, decode_utf8("msg_value"), schema)
    return decoded.withColumns({name: strict_int(name) for name in int_fields})


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, returning the arrival columns and value of each message.

    This shuffles full message values. If only a few fields are needed, decode first and then call `distinct`.
    """
    return messages.select(*ARRIVAL_COLUMNS, "msg_value").distinct()


def decode_user_records(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the arrival columns, `user_id` and `fields` for each delivery with a non-null `user_id`."""
    decoded = decode_messages(
        messages.select(*ARRIVAL_COLUMNS, "msg_value"), ["user_id", *fields]
    )
    return decoded.filter("user_id IS NOT NULL").drop("msg_value")


def erasure_requests(messages: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values from tombstones (messages with a key and a null value)."""
    tombstones = messages.filter("msg_value IS NULL AND msg_key IS NOT NULL")
    return (
        tombstones.select(decode_utf8("msg_key").alias("user_id")).dropna().distinct()
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's latest committed offset as `start_offset`, even if an earlier commit had a higher one."""
    return commits.groupBy("msg_partition").agg(
        max_by("next_offset", "commit_id").alias("start_offset")
    )


def with_start_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the committed offset of each message's partition as `start_offset`; null if the partition has no commits."""
    offsets = latest_committed_offsets(commits)
    if fits_broadcast(offsets):
        offsets = broadcast(offsets)
    return messages.join(offsets, "msg_partition", "left")


def filter_from_committed_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's committed offset, if any, and add it as `start_offset`.

    The join covers every partition. Predicates for the partitions with the highest offsets are also pushed down to the
    scan, so files that contain only consumed messages are skipped.
    """
    top_offsets = (
        latest_committed_offsets(commits)
        .orderBy(desc("start_offset"))
        .take(_MAX_SCAN_FILTERS)
    )
    predicates = (
        f"(msg_partition <> {partition}L OR msg_offset >= {offset}L)"
        for partition, offset in top_offsets
    )
    joined = with_start_offsets(
        messages.filter(" AND ".join(["true", *predicates])), commits
    )
    return joined.filter("start_offset IS NULL OR msg_offset >= start_offset")
