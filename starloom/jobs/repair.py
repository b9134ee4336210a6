"""Backfill dimension rows that stored users reference but that are missing after failed writes."""

from pyspark.sql import DataFrame

from starloom.jobs.erasure import exclude_erased
from starloom.model import ARRIVAL_COLUMNS, DIMENSIONS, MESSAGE_ID_COLUMNS, Table
from starloom.operators.keyed import first_per_key
from starloom.operators.skew import prefilter_by_keys
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    STORABLE,
    rows_from_json,
    split_records_as_json,
    stack_keys,
    decode_star_records,
    count_users_per_key,
)
from starloom.runtime import cached, map_concurrently
from starloom.sources.folders import stage
from starloom.sources.warehouse import Warehouse


def repair_orphans(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert the dimension row for each orphaned foreign key, using the earliest message that contains it.

    Returns every missing key with its user count and the message, if any, that repaired it.
    Messages from erased users are ignored.
    """
    records = exclude_erased(
        decode_star_records(messages, DIMENSIONS), warehouse.erased_users()
    )
    candidates = split_records_as_json(records, DIMENSIONS).filter(
        f"verdict = '{STORABLE}'"
    )
    referenced_keys = count_users_per_key(warehouse, DIMENSIONS)
    stored_keys = stack_keys(warehouse, DIMENSIONS)
    with cached(
        referenced_keys.join(stored_keys, ROW_ID_KEY_FIRST, "left_anti")
    ) as missing:
        earliest = first_per_key(
            prefilter_by_keys(candidates, missing, ROW_ID_KEY_FIRST),
            ROW_ID_KEY_FIRST,
            ARRIVAL_COLUMNS,
        )
        repairs = stage(missing.join(earliest, ROW_ID_KEY_FIRST, "left"))

    def backfill(table: Table) -> None:
        warehouse.append(
            table, rows_from_json(repairs.filter("row_json IS NOT NULL"), table)
        )

    map_concurrently(messages.sparkSession, backfill, DIMENSIONS)
    return repairs.selectExpr(
        *ROW_ID, "users", "row_json IS NOT NULL AS repaired", *MESSAGE_ID_COLUMNS
    )
