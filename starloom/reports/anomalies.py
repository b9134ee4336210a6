"""Anomaly detection for profiles that pass the data quality rules."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    nullif,
    percentile_approx,
    when,
)

from starloom.functions.dates import producer_instant, utc_date
from starloom.functions.geo import chord_to_km, unit_vector
from starloom.functions.text import digest_checks
from starloom.model import MESSAGE_SCHEMA, REQUIRED_FIELDS, TABLES
from starloom.operators.places import with_parsed_coordinates
from starloom.operators.skew import find_hot_key_hashes, salted_join
from starloom.operators.star import STORABLE, constraint_status
from starloom.operators.validation import filter_accepted, validate_responses
from starloom.sources.folders import stage

_CITY = ("city", "state", "country")
_MAX_PLAUSIBLE_AGE = 115
_MAX_AGE_GAP_YEARS = 1
_MIN_CITY_PLACES = 3
_MAX_CITY_DISTANCE_KM = 150


class AnomalySignal(NamedTuple):
    """An anomaly condition, weighted by the probability that it alone indicates an incorrect profile."""

    name: str
    weight: float
    is_raised: Column


def _anomaly_signals() -> list[AnomalySignal]:
    return [
        AnomalySignal(
            "age_contradicts_birth_date",
            0.8,
            F.abs("age_gap_years") > _MAX_AGE_GAP_YEARS,
        ),
        AnomalySignal("implausible_age", 0.8, col("age") > _MAX_PLAUSIBLE_AGE),
        AnomalySignal("unreadable_birth_date", 0.5, isnull("born")),
        AnomalySignal("future_date", 0.9, expr("greatest(born, registered) > fetched")),
        AnomalySignal("registered_before_birth", 0.9, expr("registered < born")),
        AnomalySignal(
            "far_from_city", 0.7, col("city_distance_km") > _MAX_CITY_DISTANCE_KM
        ),
        AnomalySignal("digest_mismatch", 0.4, ~col("digests_fit")),
        AnomalySignal("blank_text", 0.3, col("has_blank")),
        AnomalySignal("text_too_long", 0.6, col("is_too_long")),
    ]


def _extract_features(responses_df: DataFrame) -> DataFrame:
    """Extract row-level features from each valid profile, excluding credentials from the output."""
    string_fields = [
        name for name in REQUIRED_FIELDS if MESSAGE_SCHEMA[name] == "string"
    ]
    features = {
        "born": utc_date(producer_instant(col("dob"))),
        "registered": utc_date(producer_instant(col("registered_date"))),
        "fetched": utc_date("fetched_at"),
        "digests_fit": least(*digest_checks().values()),
        "has_blank": expr(" OR ".join(f"trim({name}) = ''" for name in string_fields)),
        "is_too_long": constraint_status(*TABLES) != STORABLE,
        **unit_vector("latitude", "longitude"),
    }
    profiles_df = with_parsed_coordinates(
        filter_accepted(validate_responses(responses_df))
    )
    return profiles_df.withColumns(features).select(
        "response_id", "user_id", "age", *_CITY, *features
    )


def _km_from_centre() -> Column:
    return chord_to_km(
        expr("sqrt(pow(x - centre_x, 2) + pow(y - centre_y, 2) + pow(z - centre_z, 2))")
    )


def _city_centres(features_df: DataFrame, hot_city_hashes: Sequence[int]) -> DataFrame:
    """Estimate each city's centre as the median of its distinct points, provided most of them lie near it.

    Using the median of distinct points makes the estimate robust to outliers and repeated coordinates.
    """
    points_df = features_df.select(*_CITY, *"xyz").distinct()
    medians_df = points_df.groupBy(*_CITY).agg(
        *(percentile_approx(axis, 0.5).alias(f"centre_{axis}") for axis in "xyz")
    )
    point_counts_df = (
        salted_join(points_df, medians_df, _CITY, "inner", hot_city_hashes)
        .groupBy(*medians_df.columns)
        .agg(
            count("*").alias("places"),
            count_if(_km_from_centre() <= _MAX_CITY_DISTANCE_KM).alias("near"),
        )
    )
    return point_counts_df.filter(
        f"places >= {_MIN_CITY_PLACES} AND near > places / 2"
    ).select(*medians_df.columns)


def score_profiles(responses_df: DataFrame) -> DataFrame:
    """Return each valid profile's `anomaly_score`, from 0 to 1, and its comma-separated `reasons`.

    The score is the probability that at least one raised signal is a true positive, assuming independence.
    `age_gap_years` is the stated age minus the age computed from the birth date as of the fetch date.
    `city_distance_km` is null when a city's points are too few or too scattered to estimate a centre.
    """
    features_df = stage(_extract_features(responses_df))
    [hot_city_hashes] = find_hot_key_hashes(features_df, [_CITY])
    metrics = {
        "age_gap_years": expr("age - floor(months_between(fetched, born) / 12)"),
        "city_distance_km": F.round(_km_from_centre(), 1),
    }
    signals = _anomaly_signals()
    no_anomaly_probability = math.prod(
        when(signal.is_raised, 1 - signal.weight).otherwise(1.0) for signal in signals
    )
    reasons = concat_ws(
        ",", *(when(signal.is_raised, signal.name) for signal in signals)
    )
    metrics_df = salted_join(
        features_df,
        _city_centres(features_df, hot_city_hashes),
        _CITY,
        hot=hot_city_hashes,
    ).withColumns(metrics)
    return metrics_df.select(
        "response_id",
        "user_id",
        F.round(1 - no_anomaly_probability, 4).alias("anomaly_score"),
        nullif(reasons, lit("")).alias("reasons"),
        *metrics,
    )
