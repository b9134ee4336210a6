"""Erase users from the warehouse and block them from future loads, preserving rows shared with other users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, every, isnotnull, lit

from starloom.functions.keys import content_hash
from starloom.model import DIMENSIONS, TABLES, USER, Table
from starloom.operators.messages import decode_messages
from starloom.operators.skew import fits_broadcast, salted_join
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    StarReader,
    unpivot_keys,
    filter_by_table,
    stack_keys,
)
from starloom.runtime import map_concurrently
from starloom.sources.folders import stage
from starloom.sources.warehouse import ErasableWarehouse


class IncompleteErasureError(RuntimeError):
    """The users were deleted from the tables, but `folders` from earlier runs may still contain their data."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "the erasure is incomplete until you delete these superseded folders:\n"
            + "\n".join(folders)
        )
        self.folders = folders


def _find_rows_to_delete(user_ids: DataFrame, warehouse: StarReader) -> DataFrame:
    """Return the stored rows that are referenced by at least one user being erased and by no other user."""
    requests = user_ids.selectExpr("user_id", "true AS is_requested").distinct()
    users = warehouse.read(USER).join(requests, "user_id", "left")
    refs_by_key = unpivot_keys(users, TABLES, keep=["is_requested"]).groupBy(
        *ROW_ID_KEY_FIRST
    )
    unshared_keys = refs_by_key.agg(
        every(isnotnull("is_requested")).alias("is_unshared")
    ).filter("is_unshared")
    return (
        stack_keys(warehouse)
        .join(unshared_keys, ROW_ID_KEY_FIRST, "left_semi")
        .select(*ROW_ID)
    )


def erase_users(user_ids: DataFrame, warehouse: ErasableWarehouse) -> DataFrame:
    """Delete users and the rows that only they reference. Returns the table and key of each deleted row.

    The user hashes are saved to the warehouse first, which blocks the users from all future loads. Only tables with
    deletions are rewritten. The user table is processed last, so a retry after an interruption can still find the
    rows to delete.

    The library never removes folders from earlier runs. Raises `IncompleteErasureError` if any superseded folders
    remain. Delete them and rerun to confirm the erasure.
    """
    warehouse.bar_users(hash_user_ids(user_ids))
    rows_to_delete = stage(_find_rows_to_delete(user_ids, warehouse))

    def delete_from(table: Table) -> None:
        warehouse.delete(
            table,
            filter_by_table(rows_to_delete, table).selectExpr(
                f"row_key AS {table.key}"
            ),
        )

    map_concurrently(user_ids.sparkSession, delete_from, DIMENSIONS)
    delete_from(USER)
    if folders := warehouse.superseded():
        raise IncompleteErasureError(folders)
    return rows_to_delete


def hash_user_ids(user_ids: DataFrame) -> DataFrame:
    """Return the distinct `user_hash` values, used to match users without retaining their ids."""
    return (
        user_ids.filter("user_id IS NOT NULL")
        .select(content_hash(["user_id"]).alias("user_hash"))
        .distinct()
    )


def mark_erased(records: DataFrame, erased_hashes: DataFrame | None) -> DataFrame:
    """Add an `is_erased` column that is true when the hash of `user_id` is in `erased_hashes`."""
    if erased_hashes is None:
        return records.withColumn("is_erased", lit(False))
    erased = erased_hashes.withColumn("is_erased", lit(True))
    hashed_records = records.withColumn("user_hash", content_hash(["user_id"]))
    if fits_broadcast(erased):
        marked = hashed_records.join(broadcast(erased), "user_hash", "left")
    else:
        marked = salted_join(hashed_records, erased, ["user_hash"])
    return marked.select(*records.columns, isnotnull("is_erased").alias("is_erased"))


def exclude_erased(records: DataFrame, erased_hashes: DataFrame | None) -> DataFrame:
    """Filter out the records that `mark_erased` flags."""
    return mark_erased(records, erased_hashes).filter("NOT is_erased").drop("is_erased")


def exclude_user_messages(messages: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Filter out the given users' profile messages, so that loading a backlog cannot reinsert them."""
    return exclude_erased(
        decode_messages(messages, ["user_id"]), stage(hash_user_ids(user_ids))
    ).drop("user_id")
