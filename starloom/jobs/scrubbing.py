"""Remove erased users' raw records from the response and message archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    decode,
    encode,
    explode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    transform,
    try_validate_utf8,
)

from starloom.functions.json_text import JSON_STRING_PATTERN, STRICT_JSON_OPTIONS
from starloom.jobs.erasure import mark_erased, hash_user_ids
from starloom.model import MESSAGE_ID_COLUMNS
from starloom.operators.skew import fits_broadcast
from starloom.sources.folders import Folder, Scratch

_USER_ID_FIELD_PATTERN = (
    rf'"(?:uuid|user_id|login_id)"(?=[ \t\r\n]*+:[ \t\r\n]*+({JSON_STRING_PATTERN}))'
)


def extract_user_ids(payload_col: str) -> Column:
    """Extract all `uuid`, `user_id` and `login_id` values from a payload, which need not be valid JSON or UTF-8.

    The regex runs on the payload as ISO-8859-1 (one character per byte). Only the matches are decoded as UTF-8.
    """

    def parse_literal(literal: Column) -> Column:
        text = try_validate_utf8(encode(literal, "ISO-8859-1").cast("string"))
        return get(
            from_json(
                concat(lit("["), text, lit("]")), "array<string>", STRICT_JSON_OPTIONS
            ),
            0,
        )

    latin1 = decode(col(payload_col).cast("binary"), "ISO-8859-1")
    return transform(
        array_distinct(regexp_extract_all(latin1, lit(_USER_ID_FIELD_PATTERN), 1)),
        parse_literal,
    )


def _write_scrubbed(
    archive: DataFrame,
    payload_col: str,
    id_cols: Sequence[str],
    user_ids: DataFrame,
    path: str,
) -> None:
    """Write the archive to `path`, excluding records that reference the given users.

    Only the ids of the records to drop are joined back, so payloads are not shuffled if those ids fit in a broadcast.
    """
    with Scratch(archive.sparkSession) as scratch:
        user_refs = scratch.stage(
            archive.select(
                *id_cols, explode(extract_user_ids(payload_col)).alias("user_id")
            )
        )
        marked = mark_erased(user_refs, scratch.stage(hash_user_ids(user_ids)))
        drop_ids = scratch.stage(marked.filter("is_erased").select(*id_cols).distinct())
        retained = archive.join(
            broadcast(drop_ids) if fits_broadcast(drop_ids) else drop_ids,
            list(id_cols),
            "left_anti",
        )
        partition_by = [name for name in archive.columns if name == "msg_day"]
        Folder(archive.sparkSession, path).publish(
            retained.select(*archive.columns), partition_by
        )


def scrub_responses(archive: DataFrame, user_ids: DataFrame, path: str) -> None:
    """Copy archived responses to a new `path`, dropping those that reference one of the users anywhere in the body.

    All other rows are unchanged. The copy is published atomically; the owner must then swap it in for the archive.
    """
    _write_scrubbed(archive, "body", ["response_id"], user_ids, path)


def scrub_messages(archive: DataFrame, user_ids: DataFrame, path: str) -> None:
    """Scrub archived messages as in `scrub_responses`, preserving tombstones and any daily partitioning."""
    _write_scrubbed(archive, "msg_value", MESSAGE_ID_COLUMNS, user_ids, path)
