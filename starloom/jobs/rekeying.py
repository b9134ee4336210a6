"""Migrate locations and contacts to stable surrogate keys.

Producers that hash with a per-process seed generate a new key for the same address or phone after every restart.
This job merges the resulting duplicate rows and updates the users' foreign keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, zeroifnull

from starloom.functions.keys import surrogate_key
from starloom.model import CONTACT, LOCATION, USER, Table
from starloom.operators.profiles import natural_key_columns
from starloom.operators.skew import find_hot_key_hashes, salted_join
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    StarReader,
    filter_by_table,
    count_users_per_key,
)
from starloom.runtime import run_actions_concurrently, union_all
from starloom.sources.tables import VersionedTable
from starloom.sources.warehouse import ParquetWarehouse

REKEYED_TABLES = (LOCATION, CONTACT)


def key_map_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that maps each old location and contact key to its new key and merge group."""
    key_fields = dict.fromkeys(
        ("table_name", "old_key", "survivor_key", "new_key"), "string"
    )
    return VersionedTable(
        spark, path, {**key_fields, "group_rows": "bigint", "group_users": "bigint"}
    )


def _build_key_map(source: StarReader) -> DataFrame:
    def compute_new_keys(table: Table) -> DataFrame:
        fallback_key = concat(lit("row-"), surrogate_key(table.key))
        new_key = coalesce(
            surrogate_key(natural_key_columns()[table.key]), fallback_key
        )
        return (
            source.read(table)
            .select(lit(table.name), table.key, new_key)
            .toDF(*ROW_ID, "new_key")
        )

    group_cols = ["new_key", "table_name"]
    keys = union_all(map(compute_new_keys, REKEYED_TABLES))
    groups = (
        keys.join(count_users_per_key(source, REKEYED_TABLES), ROW_ID_KEY_FIRST, "left")
        .groupBy(*group_cols)
        .agg(
            F.min("row_key").alias("survivor_key"),
            count("*").alias("group_rows"),
            zeroifnull(F.sum("users")).alias("group_users"),
        )
    )
    return salted_join(keys, groups, group_cols, "inner").withColumnRenamed(
        "row_key", "old_key"
    )


def rekey(source: StarReader, target: ParquetWarehouse, key_map_path: str) -> None:
    """Write the location, contact and user tables to `target` with stable keys, and save `key_map_table`.

    Rows with the same natural key (address or phone) are deduplicated, keeping the one with the smallest old key.
    Rows with an incomplete natural key are not merged. The source is never modified, so it stays usable throughout.
    """
    target.create([USER, *REKEYED_TABLES])
    key_map = key_map_table(target.spark, key_map_path)
    key_map.replace(_build_key_map(source))

    def read_key_map(table: Table) -> DataFrame:
        return filter_by_table(key_map.read(), table).selectExpr(
            f"old_key AS {table.key}", "survivor_key", "new_key"
        )

    def merge_rows(table: Table) -> None:
        survivors = source.read(table).join(
            read_key_map(table).filter(f"{table.key} = survivor_key"), table.key
        )
        target.replace(table, survivors.withColumn(table.key, col("new_key")))

    def remap_users() -> None:
        users = source.read(USER)
        for table, hot_hashes in zip(
            REKEYED_TABLES,
            find_hot_key_hashes(users, [[table.key] for table in REKEYED_TABLES]),
        ):
            users = salted_join(
                users,
                read_key_map(table).drop("survivor_key"),
                [table.key],
                hot=hot_hashes,
            )
            users = users.withColumn(table.key, coalesce("new_key", table.key)).drop(
                "new_key"
            )
        target.replace(USER, users)

    run_actions_concurrently(
        target.spark,
        lambda: merge_rows(LOCATION),
        lambda: merge_rows(CONTACT),
        remap_users,
    )
