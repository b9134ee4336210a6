"""Reports on profile service responses and their processing outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    struct,
)

from starloom.functions.dates import (
    consumer_instant,
    millis_between,
    producer_instant,
    utc_date,
)
from starloom.functions.json_text import leaf_types
from starloom.functions.keys import surrogate_key
from starloom.functions.text import any_null
from starloom.model import (
    DATE_FIELDS,
    MESSAGE_SCHEMA,
    NESTED_PROFILE_SCHEMA,
    REQUIRED_FIELDS,
)
from starloom.operators import validation
from starloom.operators.profiles import (
    extract_first_profiles,
    flatten_profiles,
    natural_key_columns,
    parse_responses,
)
from starloom.operators.sequences import (
    Running,
    count_before,
    hot_key_slices,
    previous,
    scan,
)
from starloom.operators.validation import (
    filter_accepted,
    first_failure_reason,
    validate_profiles,
    validate_responses,
)
from starloom.sources.folders import stage

_FETCH_ORDER = ("fetched_at", "response_id")


def surrogate_keys(responses: DataFrame) -> DataFrame:
    """Return each distinct natural key in the valid profiles, with its surrogate key and record count."""
    natural_key_cols = natural_key_columns()
    profiles = filter_accepted(validate_responses(responses)).withColumns(
        natural_key_cols
    )
    natural_keys = profiles.unpivot(
        "response_id", list(natural_key_cols), "key_name", "source_text"
    )
    return natural_keys.groupBy("key_name", "source_text").agg(
        surrogate_key("source_text").alias("surrogate_key"),
        count("*").alias("records"),
        F.min("response_id").alias("first_response_id"),
    )


def compare_date_parsing(responses: DataFrame) -> DataFrame:
    """Return each profile's two dates as parsed by the producer, as parsed by the consumer, and as stored."""
    profiles = flatten_profiles(extract_first_profiles(responses))
    dates = profiles.unpivot(
        "response_id", list(DATE_FIELDS), "field_name", "date_text"
    )
    date_text = col("date_text")
    parsed = dates.withColumns(
        {
            "producer_time": producer_instant(date_text),
            "consumer_time": consumer_instant(date_text),
        }
    )
    return parsed.withColumn("stored_day", utc_date("consumer_time"))


def daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses and users per UTC day and validation outcome, with each outcome's share of daily responses."""
    day = utc_date("fetched_at").alias("fetch_day")
    outcome = expr("coalesce(reject_reason, 'accepted') AS outcome")
    validated = validate_responses(responses).select(day, outcome, "user_id")
    counts = validated.groupBy("fetch_day", "outcome").agg(
        count("*").alias("responses"), count_distinct("user_id").alias("users")
    )
    return counts.selectExpr(
        "*", "responses / sum(responses) OVER (PARTITION BY fetch_day) AS day_share"
    )


def failure_combinations(responses: DataFrame) -> DataFrame:
    """Count profiles per combination of validation failures, evaluating each rule independently."""
    flags = {
        "bad_date": isnotnull(first_failure_reason(validation.readability_rules())),
        "incomplete": any_null(leaf_types(NESTED_PROFILE_SCHEMA, "profile")),
        "bad_age": isnotnull(first_failure_reason(validation.age_rules())),
        "bad_coordinates": isnotnull(
            first_failure_reason(validation.coordinate_rules())
        ),
        "bad_email": isnotnull(first_failure_reason(validation.email_rules())),
    }
    flagged = flatten_profiles(extract_first_profiles(responses)).withColumns(flags)
    return flagged.groupBy(*flags).agg(count("*").alias("records"))


def count_missing_fields(responses: DataFrame) -> DataFrame:
    """Count nulls, blanks, and blanks in accepted profiles, per UTC day and required field."""

    def build_counts_sql(name: str) -> str:
        is_blank = f"trim({name}) = ''" if MESSAGE_SCHEMA[name] == "string" else "false"
        return f"""struct('{name}' AS field_name, count(*) AS records, count_if({name} IS NULL) AS null_values,
                          count_if({is_blank}) AS blank_values,
                          count_if({is_blank} AND reject_reason IS NULL) AS blank_accepted)"""

    by_day = validate_profiles(
        flatten_profiles(extract_first_profiles(responses))
    ).groupBy(utc_date("fetched_at").alias("fetch_day"))
    totals = by_day.agg(
        expr(f"array({', '.join(map(build_counts_sql, REQUIRED_FIELDS))}) AS fields")
    )
    return totals.select("fetch_day", inline("fields"))


def _scan_by_run(
    responses: DataFrame, derived_sql: str, **running_cols: Running
) -> DataFrame:
    """Project responses to their fetch metadata and a `derived_sql` column, then scan each run in fetch order."""
    fetches = stage(
        responses.selectExpr("run_id", *_FETCH_ORDER, "http_status", derived_sql)
    )
    return scan(
        fetches,
        "run_id",
        _FETCH_ORDER,
        hot_key_slices(fetches, "run_id", _FETCH_ORDER),
        **running_cols,
    )


def run_summaries(responses: DataFrame) -> DataFrame:
    """Summarize each fetch run: total, failed and accepted responses, time range, and longest pause."""
    valid_user_sql = "IF(reject_reason IS NULL, user_id, NULL) AS valid_user"
    with_previous = _scan_by_run(
        validate_responses(responses),
        valid_user_sql,
        fetched_before=previous("fetched_at"),
    )
    return with_previous.groupBy("run_id").agg(
        count("*").alias("responses"),
        expr("count_if(http_status IS DISTINCT FROM 200) AS http_failures"),
        count("valid_user").alias("accepted"),
        count_distinct("valid_user").alias("accepted_users"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.max(millis_between("fetched_before", "fetched_at")).alias("longest_pause_ms"),
    )


def retry_storms(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive unusable responses within a run."""
    is_ok_sql = "outcome = 'ok' AS is_ok"
    prior_successes = count_before(col("is_ok"))
    failures = _scan_by_run(
        parse_responses(responses), is_ok_sql, successes_before=prior_successes
    ).filter("NOT is_ok")
    streaks = failures.groupBy("run_id", "successes_before").agg(
        F.min(struct(*_FETCH_ORDER)).alias("first"),
        F.max(struct(*_FETCH_ORDER)).alias("last"),
        count("*").alias("failures"),
        count_if(isnull("http_status")).alias("timeouts"),
    )
    return streaks.filter(col("failures") >= min_failures).selectExpr(
        "first.response_id AS first_response_id",
        "run_id",
        "last.response_id AS last_response_id",
        "first.fetched_at AS started_at",
        "last.fetched_at AS ended_at",
        "failures",
        "timeouts",
    )
