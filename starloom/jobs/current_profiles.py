"""Maintain the latest profile per user, since the warehouse only stores the first version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from starloom.functions.keys import CONTENT_HASH_TYPE, content_hash
from starloom.model import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SCHEMA,
    PROFILE_FIELDS,
    RECORD_SCHEMA,
    TABLES,
)
from starloom.operators.star import (
    StarReader,
    denormalize_profiles,
    decode_star_records,
    filter_storable,
)
from starloom.sources.tables import VersionedTable


class CurrentProfiles:
    """Latest profile per user. Rows track their source message, so batching and apply order do not matter."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            **RECORD_SCHEMA,
            **ARRIVAL_SCHEMA,
            "starting_content": CONTENT_HASH_TYPE,
        }
        self._table = VersionedTable(spark, path, schema)

    def start_from(self, warehouse: StarReader) -> None:
        """Initialize the table from the warehouse's users. Does nothing if the table already exists."""
        if not self._table.exists():
            null_arrival_cols = {
                name: lit(None).cast(dtype) for name, dtype in ARRIVAL_SCHEMA.items()
            }
            profiles = denormalize_profiles(warehouse).withColumn(
                "starting_content", content_hash(PROFILE_FIELDS)
            )
            self._table.replace(profiles.withColumns(null_arrival_cols))

    def apply(self, messages: DataFrame) -> None:
        """Upsert each user's latest message that is storable in every table, unless the existing row is newer."""
        candidates = self._table.read().unionByName(
            filter_storable(decode_star_records(messages), *TABLES),
            allowMissingColumns=True,
        )
        value_cols = ", ".join(
            name for name in (*PROFILE_FIELDS, *ARRIVAL_COLUMNS) if name != "user_id"
        )
        latest = candidates.groupBy("user_id").agg(
            expr(
                f"max_by(struct({value_cols}), struct({', '.join(ARRIVAL_COLUMNS)})) AS latest"
            ),
            F.max("starting_content").alias("starting_content"),
        )
        self._table.replace(latest.select("user_id", "latest.*", "starting_content"))

    def read(self) -> DataFrame:
        """Return the profiles with `upsert_action` and their source message's timestamp as `updated_at`.

        The action is `inserted`, `updated` or `unchanged`, relative to the initial load.
        """
        action = (
            when(isnull("starting_content"), "inserted")
            .when(content_hash(PROFILE_FIELDS) != col("starting_content"), "updated")
            .otherwise("unchanged")
        )
        profiles = self._table.read().withColumn("upsert_action", action)
        return profiles.selectExpr(
            *PROFILE_FIELDS, "upsert_action", "msg_timestamp AS updated_at"
        )
