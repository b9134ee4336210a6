"""Queries that decode topic messages and report on their keys, offsets and users."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.summaries import DailyUserSketches
from starloom.model import MESSAGE_ID_COLUMNS, PROFILE_FIELDS
from starloom.operators.messages import decode_messages, deduplicate_messages
from starloom.operators.star import (
    ROW_ID,
    split_records,
    decode_star_records,
    find_constraint_violations,
)
from starloom.reports import history, keys, offsets, schemas
from starloom.sources.dataset import Dataset
from starloom.sources.folders import new_work_dir


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into 28 typed fields; fields the payload does not supply are null."""
    return decode_messages(Dataset(spark, data_dir).messages()).selectExpr(
        *MESSAGE_ID_COLUMNS, *PROFILE_FIELDS
    )


def split_star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into six warehouse rows, each validated against its table's constraints."""
    star_rows_df = split_records(
        decode_star_records(deduplicate_messages(Dataset(spark, data_dir).envelopes()))
    )
    return star_rows_df.selectExpr(
        *MESSAGE_ID_COLUMNS, *ROW_ID, "verdict", *PROFILE_FIELDS
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every null key and length violation that would cause a table to reject a message's row."""
    return (
        find_constraint_violations(
            decode_star_records(Dataset(spark, data_dir).messages())
        )
        .drop("msg_timestamp")
        .distinct()
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and count the candidate rows that a first-write-wins load discards."""
    return keys.find_duplicate_keys(Dataset(spark, data_dir).messages())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: values that appear in at least 1% of deliveries and would skew a load."""
    return keys.find_heavy_hitters(Dataset(spark, data_dir).messages())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types that producers send with the consumer's expected schema."""
    return schemas.infer_message_fields(Dataset(spark, data_dir).messages())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that a consumer silently skips when it tolerates data loss."""
    return offsets.find_offset_gaps(Dataset(spark, data_dir).envelopes())


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrived in their partition after newer ones, to help choose a watermark delay."""
    return offsets.find_late_arrivals(Dataset(spark, data_dir).envelopes())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stopped consumer's lag for each partition."""
    dataset = Dataset(spark, data_dir)
    return offsets.compute_consumer_lag(dataset.envelopes(), dataset.commits())


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's address history with validity periods (SCD Type 2)."""
    table = history.address_history_table(spark, new_work_dir(spark))
    table.replace(history.address_periods(Dataset(spark, data_dir).messages()))
    return table.read()


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert successive profile snapshots into a field-level change feed."""
    return history.field_changes(Dataset(spark, data_dir).messages())


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and per trailing week from persisted daily sketches."""
    sketches = DailyUserSketches(spark, new_work_dir(spark))
    sketches.add(Dataset(spark, data_dir).messages())
    return sketches.estimates()
