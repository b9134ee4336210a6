"""Revalidate stored profiles against stricter rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.keys import CONTENT_HASH_TYPE, content_hash
from starloom.model import PROFILE_FIELDS, RECORD_SCHEMA, USER
from starloom.operators.star import denormalize_profiles
from starloom.operators.validation import Rule, validate_profiles, rejected
from starloom.sources.folders import stage, staged
from starloom.sources.tables import KeyedLog
from starloom.sources.warehouse import ErasableWarehouse


def profile_quarantine_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the table of full profiles removed from the warehouse, each with its reject reason."""
    return KeyedLog(
        spark,
        path,
        {**RECORD_SCHEMA, "reject_reason": "string", "content": CONTENT_HASH_TYPE},
    )


def revalidate(
    warehouse: ErasableWarehouse, rules: Sequence[Rule], quarantine_path: str
) -> DataFrame:
    """Move users whose stored profile fails a rule to `profile_quarantine_table`, and return their ids and reasons.

    Rows are deleted only from the user table, since dimension rows may be shared. The quarantine is written first and
    skips duplicate profiles, so an interrupted run loses no data and is safe to retry.
    """
    with staged(
        rejected(validate_profiles(denormalize_profiles(warehouse), rules))
    ) as invalid:
        if not invalid.isEmpty():
            quarantine = profile_quarantine_table(invalid.sparkSession, quarantine_path)
            quarantine.append(
                invalid.withColumn("content", content_hash(PROFILE_FIELDS)),
                ["user_id", "content"],
            )
            warehouse.delete(USER, invalid)
        return stage(invalid.select(USER.key, "reject_reason"))
