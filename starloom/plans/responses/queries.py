"""Queries that parse, flatten and validate API responses and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.triage import triage_responses, triage_table
from starloom.model import PROFILE_FIELDS
from starloom.operators.profiles import (
    explode_profiles,
    extract_first_profiles,
    flatten_profiles,
    parse_responses,
)
from starloom.operators.validation import validate_profiles
from starloom.reports import anomalies, responses, schemas
from starloom.sources.dataset import Dataset
from starloom.sources.folders import new_work_dir


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's parse outcome and result count, with the first result's UUID and nationality."""
    return parse_responses(Dataset(spark, data_dir).responses()).selectExpr(
        "response_id",
        "outcome",
        "array_size(results) AS result_count",
        "profile.login.uuid",
        "profile.nat",
    )


def flatten_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first profile of each usable response into 28 fields, without validating it."""
    dataset = Dataset(spark, data_dir)
    return flatten_profiles(
        extract_first_profiles(dataset.responses()), dataset.as_of
    ).selectExpr("response_id", *PROFILE_FIELDS)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected records separately, and return each response's first validation failure, if any."""
    dataset = Dataset(spark, data_dir)
    path = new_work_dir(spark)
    triage_responses(dataset.responses(), path, dataset.as_of)
    return (
        triage_table(spark, path)
        .read()
        .select("response_id", "user_id", "reject_reason", "missing_fields")
    )


def unnest_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode and validate all results of each response, including those the producer skips."""
    validated_df = validate_profiles(
        flatten_profiles(explode_profiles(Dataset(spark, data_dir).responses()))
    )
    profile_columns = ("user_id", "nationality", "street", "postcode", "email")
    return validated_df.select(
        "response_id", "result_index", *profile_columns, "reject_reason"
    )


def surrogate_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map birth timestamps, registration timestamps, addresses and phone numbers to their surrogate keys."""
    return responses.surrogate_keys(Dataset(spark, data_dir).responses())


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both profile dates with both parsing rules to show which are accepted but stored as null."""
    return responses.compare_date_parsing(Dataset(spark, data_dir).responses())


def reject_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by day and validation outcome."""
    return responses.daily_outcomes(Dataset(spark, data_dir).responses())


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of failed rules, which are hidden when only the first failure is reported."""
    return responses.failure_combinations(Dataset(spark, data_dir).responses())


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, and blank strings that pass validation, by day and field."""
    return responses.count_missing_fields(Dataset(spark, data_dir).responses())


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fetch run: volume fetched, volume publishable and stall duration."""
    return responses.run_summaries(Dataset(spark, data_dir).responses())


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retry storms: three or more consecutive unusable responses within a run."""
    return responses.retry_storms(Dataset(spark, data_dir).responses())


def response_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested path and JSON type in the profiles, including paths that are never read."""
    return schemas.infer_profile_paths(Dataset(spark, data_dir).responses())


def anomalous_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its reasons for each valid profile."""
    return anomalies.score_profiles(Dataset(spark, data_dir).responses())
