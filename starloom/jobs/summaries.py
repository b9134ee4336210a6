"""Persisted sketches that estimate daily users and test key membership without scanning the source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from starloom.functions.dates import utc_date
from starloom.model import TABLES, Table
from starloom.operators import bloom
from starloom.operators.messages import decode_messages, decode_user_records
from starloom.operators.star import StarReader, unpivot_keys
from starloom.runtime import map_concurrently, union_all
from starloom.sources.tables import VersionedTable

# 2^14 registers: at most 16 KB per day, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


class DailyUserSketches:
    """One HyperLogLog sketch of the topic's users per UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        self._sketches = VersionedTable(
            spark, path, {"msg_day": "date", "sketch": "binary"}
        )

    def add(self, messages: DataFrame) -> None:
        """Merge messages into the daily sketches. This operation is idempotent."""
        by_day = decode_user_records(messages).groupBy(
            utc_date("msg_timestamp").alias("msg_day")
        )
        # Hash the id first because the sketch ignores empty strings.
        new_sketches = by_day.agg(
            hll_sketch_agg(xxhash64("user_id"), _SKETCH_PRECISION).alias("sketch")
        )
        combined = self._sketches.read().unionByName(new_sketches)
        self._sketches.replace(
            combined.groupBy("msg_day").agg(hll_union_agg("sketch").alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate daily and trailing seven-day distinct user counts for each day that has users."""
        exploded = self._sketches.read().selectExpr(
            "*", "explode(sequence(0, 6)) AS days_later"
        )
        totals = exploded.groupBy(
            date_add("msg_day", "days_later").alias("msg_day")
        ).agg(
            expr(
                "max(IF(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS day_users"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_users"),
        )
        return totals.filter("day_users IS NOT NULL")


class KeyBloomFilters:
    """One Bloom filter per warehouse table, using about two bytes per stored key."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._filters = {
            table: VersionedTable(spark, f"{path}/{table.name}", bloom.SCHEMA)
            for table in TABLES
        }

    def rebuild(self, warehouse: StarReader) -> None:
        """Rebuild the filters from the keys currently in the warehouse."""

        def rebuild_filter(table: Table) -> None:
            self._filters[table].replace(
                bloom.build_filter(warehouse.read(table), table.key)
            )

        map_concurrently(self._spark, rebuild_filter, TABLES)

    def screen(self, messages: DataFrame) -> DataFrame:
        """Return the messages' distinct keys per table with a `maybe_stored` flag. False means definitely new."""
        keys = (
            unpivot_keys(
                decode_messages(messages, [table.key for table in TABLES]), TABLES
            )
            .dropna()
            .distinct()
        )
        filters = union_all(
            self._filters[table].read().withColumn("table_name", lit(table.name))
            for table in TABLES
        )
        return bloom.probe_filters(
            keys, "row_key", filters, "table_name", "maybe_stored"
        )
