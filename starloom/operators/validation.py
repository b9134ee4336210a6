"""Data quality rules that determine which profiles are published."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from starloom.functions.barriers import evaluate_once
from starloom.functions.geo import DEGREE_LIMITS, in_range, parse_degrees
from starloom.functions.text import any_null, has_at_sign, null_column_names
from starloom.model import PROFILE_FIELDS, RECORD_SCHEMA, REQUIRED_FIELDS
from starloom.operators.profiles import flatten_profiles, parse_responses


class Rule(NamedTuple):
    """A validation rule that rejects a record with `reason` when `fails` is true. A null condition passes."""

    reason: str
    fails: Column


def readability_rules() -> list[Rule]:
    """Require a parsed profile with a registration date from which tenure can be computed."""
    return [
        Rule("malformed_response", isnull("profile")),
        Rule("bad_registered_date", isnull("years_since_registration")),
    ]


def completeness_rules() -> list[Rule]:
    """Reject nulls in required fields. Empty strings are allowed."""
    return [Rule("missing_fields", any_null(REQUIRED_FIELDS))]


def age_rules() -> list[Rule]:
    """Reject negative ages. There is no upper bound."""
    return [Rule("invalid_age", expr("age < 0"))]


def coordinate_rules() -> list[Rule]:
    """Require numeric coordinates within their inclusive ranges. Latitude is checked before longitude."""
    rules = []
    for axis, limit in DEGREE_LIMITS.items():
        raw_value = col(f"coordinates_{axis}")
        degrees = parse_degrees(raw_value)
        rules.append(
            Rule("unparseable_coordinates", isnotnull(raw_value) & isnull(degrees))
        )
        rules.append(Rule("invalid_coordinates", ~in_range(degrees, limit)))
    return rules


def email_rules() -> list[Rule]:
    """Require the email to contain an @."""
    return [Rule("invalid_email", ~has_at_sign("email"))]


def profile_rules() -> list[Rule]:
    """Return the default profile rules, in the order in which failures are reported."""
    return (
        readability_rules()
        + completeness_rules()
        + age_rules()
        + coordinate_rules()
        + email_rules()
    )


def stored_profile_rules() -> list[Rule]:
    """Return the rules for profiles read from the warehouse, which also require non-null keys."""
    return (
        [Rule("missing_fields", any_null(PROFILE_FIELDS))]
        + age_rules()
        + coordinate_rules()
        + email_rules()
    )


def strict_text_rules() -> list[Rule]:
    """Reject empty strings, and require emails to have no spaces and exactly one @ with characters on both sides."""
    string_columns = ", ".join(
        name for name, dtype in RECORD_SCHEMA.items() if dtype == "string"
    )
    is_valid_email = col("email").rlike(r"\A[^@ ]+@[^@ ]+\z")
    return [
        Rule("empty_value", expr(f"'' IN ({string_columns})")),
        Rule("email_format", ~is_valid_email),
    ]


def override_rules(
    rules: Sequence[Rule], overrides: Mapping[str, str | None]
) -> list[Rule]:
    """Drop the rules whose reason is in `overrides`, then append a rule for each override with a SQL condition."""
    new_rules = [
        Rule(reason, expr(condition))
        for reason, condition in overrides.items()
        if condition
    ]
    return [rule for rule in rules if rule.reason not in overrides] + new_rules


def first_failure_reason(rules: Iterable[Rule]) -> Column:
    """Return the reason of the first rule a record fails, or null if it passes every rule."""
    return coalesce(
        *(when(rule.fails, rule.reason) for rule in rules), lit(None).cast("string")
    )


def filter_valid(records: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the records that pass every rule."""
    return records.filter(isnull(first_failure_reason(rules)))


def validate_profiles(
    profiles: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Add `reject_reason` using `rules` (default: `profile_rules`), and list `missing_fields` if that is the reason."""
    reason = first_failure_reason(profile_rules() if rules is None else rules)
    validated = profiles.withColumn("reject_reason", evaluate_once(reason))
    missing_fields = when(
        expr("reject_reason = 'missing_fields'"), null_column_names(REQUIRED_FIELDS)
    )
    return validated.withColumn("missing_fields", missing_fields)


def validate_responses(
    responses: DataFrame, as_of: date | None = None, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Flatten and validate the first profile of every response. Tenure is computed up to `as_of` (default: today)."""
    return validate_profiles(flatten_profiles(parse_responses(responses), as_of), rules)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the validated rows that passed every rule."""
    return validated.filter("reject_reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the validated rows that have a `reject_reason`."""
    return validated.filter("reject_reason IS NOT NULL")
