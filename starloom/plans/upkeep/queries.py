"""Warehouse audits, and maintenance jobs that write to a copy of the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.ages import refresh_ages
from starloom.jobs.columns import backfill_columns
from starloom.jobs.current_profiles import CurrentProfiles
from starloom.jobs.erasure import erase_users, exclude_user_messages
from starloom.jobs.rekeying import key_map_table, rekey
from starloom.jobs.repair import repair_orphans
from starloom.jobs.revalidation import profile_quarantine_table, revalidate
from starloom.jobs.scrubbing import scrub_messages, scrub_responses
from starloom.jobs.summaries import KeyBloomFilters
from starloom.model import (
    LOGIN,
    MESSAGE_ID_COLUMNS,
    PROFILE_FIELDS,
    TABLES,
    USER,
    Table,
)
from starloom.operators.messages import erasure_requests
from starloom.operators.star import denormalize_profiles
from starloom.operators.validation import stored_profile_rules, strict_text_rules
from starloom.reports import integrity, keys
from starloom.runtime import run_actions_concurrently, union_all
from starloom.sources.dataset import Dataset
from starloom.sources.folders import stage, new_work_dir
from starloom.sources.warehouse import ParquetWarehouse


def _writable_copy(data: Dataset, tables: Sequence[Table] = TABLES) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(data.spark, new_work_dir(data.spark))
    warehouse.copy_from(data, tables)
    return warehouse


def user_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide row per stored user."""
    return denormalize_profiles(Dataset(spark, data_dir)).selectExpr(
        *PROFILE_FIELDS, "missing_rows"
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with null foreign keys or missing dimension rows, and orphaned rows with no user."""
    return integrity.find_referential_violations(Dataset(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 33 warehouse columns: nulls, blanks, distinct values, ranges and lengths."""
    return integrity.profile_columns(Dataset(spark, data_dir))


def login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digest mismatches and shared passwords and usernames without exposing credentials."""
    return integrity.audit_logins(Dataset(spark, data_dir).read(LOGIN))


def misattributed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses and contacts misattributed to a user because an earlier row with the same key was kept."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_misattributions(dataset.messages(), dataset)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile users across the responses, topic and warehouse to show which stage each one reached."""
    dataset = Dataset(spark, data_dir)
    return integrity.reconcile_users(
        dataset.responses(), dataset.messages(), dataset.read(USER)
    )


def orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows from the topic and return the repair outcome for each missing key."""
    dataset = Dataset(spark, data_dir)
    return repair_orphans(dataset.messages(), _writable_copy(dataset))


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase tombstoned users and list the deleted rows."""
    dataset = Dataset(spark, data_dir)
    return erase_users(erasure_requests(dataset.envelopes()), _writable_copy(dataset))


def erasure_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the profiles of tombstoned users, leaving the messages that are safe to load or retain."""
    dataset = Dataset(spark, data_dir)
    return exclude_user_messages(
        dataset.messages(), erasure_requests(dataset.envelopes())
    )


def archive_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the responses and the topic without erased users' raw records, and list the remaining records."""
    dataset = Dataset(spark, data_dir)
    scrubbed_dataset = Dataset(spark, new_work_dir(spark))
    user_ids_df = stage(erasure_requests(dataset.envelopes()))
    run_actions_concurrently(
        spark,
        lambda: scrub_responses(
            dataset.responses(),
            user_ids_df,
            f"{scrubbed_dataset.path}/api_responses.parquet",
        ),
        lambda: scrub_messages(
            dataset.messages(),
            user_ids_df,
            f"{scrubbed_dataset.path}/topic_messages.parquet",
        ),
    )
    responses_df = scrubbed_dataset.responses().selectExpr(
        "'responses' AS archive_name", "response_id", "octet_length(body) AS size"
    )
    messages_df = scrubbed_dataset.envelopes().selectExpr(
        "'messages' AS archive_name", *MESSAGE_ID_COLUMNS, "length(msg_value) AS size"
    )
    return union_all([responses_df, messages_df]).selectExpr(
        "* EXCEPT (size)", "bigint(size) AS payload_bytes"
    )


def warehouse_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate stored profiles against stricter rules and report whether each user is retained or quarantined."""
    warehouse = _writable_copy(Dataset(spark, data_dir))
    quarantine_dir = new_work_dir(spark)
    revalidate(warehouse, stored_profile_rules() + strict_text_rules(), quarantine_dir)
    retained_df = warehouse.read(USER).selectExpr("user_id", "true AS has_stayed")
    quarantined_df = (
        profile_quarantine_table(spark, quarantine_dir)
        .read()
        .select("user_id", "reject_reason")
    )
    status_exprs = (
        "has_stayed IS NOT NULL AS in_warehouse",
        "reject_reason IS NOT NULL AS in_quarantine",
    )
    return retained_df.join(quarantined_df, "user_id", "full").selectExpr(
        "user_id", "reject_reason", *status_exprs
    )


def column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table with first and last names backfilled from each user's first valid response."""
    dataset = Dataset(spark, data_dir)
    warehouse = _writable_copy(dataset, [USER])
    backfill_columns(
        dataset.responses(),
        warehouse,
        {"first_name": "name.first", "last_name": "name.last"},
    )
    return warehouse.read(USER)


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming keys that would collide under a case-insensitive collation, and the variant to keep."""
    dataset = Dataset(spark, data_dir)
    return keys.find_case_collisions(dataset.messages(), dataset)


def rekey_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate addresses and contacts to stable keys, update user foreign keys, and return the old-to-new key map."""
    work_dir = new_work_dir(spark)
    rekey(
        Dataset(spark, data_dir),
        ParquetWarehouse(spark, f"{work_dir}/warehouse"),
        f"{work_dir}/key_map",
    )
    return key_map_table(spark, f"{work_dir}/key_map").read()


def refresh_age_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored ages and years since registration as of the dataset's date, and return old and new values."""
    dataset = Dataset(spark, data_dir)
    return refresh_ages(
        dataset, ParquetWarehouse(spark, new_work_dir(spark)), dataset.as_of
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest message over the stored profiles and return the current profiles."""
    dataset = Dataset(spark, data_dir)
    profiles = CurrentProfiles(spark, new_work_dir(spark))
    profiles.start_from(dataset)
    profiles.apply(dataset.messages())
    return profiles.read()


def stored_key_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each key in the topic against persisted Bloom filters of the stored keys."""
    dataset = Dataset(spark, data_dir)
    bloom_filters = KeyBloomFilters(spark, new_work_dir(spark))
    bloom_filters.rebuild(dataset)
    return bloom_filters.screen(dataset.messages())
