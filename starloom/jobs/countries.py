"""Predict an address's country from the formats of its postcode and phone numbers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from starloom.functions.text import format_mask
from starloom.operators.skew import salted_join
from starloom.sources.tables import VersionedTable

FEATURE_COLUMNS = ("postcode", "phone", "cell")
_FORMAT_COLUMNS = [f"{feature}_form" for feature in FEATURE_COLUMNS]
# This sentinel cannot collide with a real mask, since the only letter in a mask is A.
_NULL_FORMAT = "null"
# Smoothing probability for a format never observed in a country.
_UNSEEN_PROBABILITY = 1e-4


def with_formats(df: DataFrame) -> DataFrame:
    """Add format masks for postcode, phone and cell. These are the model's only features."""
    masks = (
        coalesce(format_mask(feature), lit(_NULL_FORMAT)) for feature in FEATURE_COLUMNS
    )
    return df.withColumns(dict(zip(_FORMAT_COLUMNS, masks)))


def _unpivot_features(df: DataFrame) -> DataFrame:
    pairs = ", ".join(
        f"'{feature}', {format_column}"
        for feature, format_column in zip(FEATURE_COLUMNS, _FORMAT_COLUMNS)
    )
    return df.selectExpr("*", f"stack({len(FEATURE_COLUMNS)}, {pairs}) AS (clue, form)")


def _format_likelihood(clue: str) -> Column:
    """Aggregate one country's matched counts into the smoothed likelihood of the observed format of feature `clue`."""
    format_count = zeroifnull(F.max(when(col("clue") == clue, col("form_rows"))))
    return format_count / (col("country_rows") + 1) + _UNSEEN_PROBABILITY


class CountryModel:
    """Naive Bayes classifier over the three format masks, saved as a count table that is joined and never collected."""

    def __init__(self, spark: SparkSession, path: str):
        string_columns = dict.fromkeys(("country", "clue", "form"), "string")
        self._counts = VersionedTable(
            spark,
            path,
            {**string_columns, "form_rows": "bigint", "country_rows": "bigint"},
        )

    def train(self, training_df: DataFrame) -> None:
        """Train on the rows from `with_formats` that have a non-null `country`, and save the model."""
        labelled_df = training_df.filter("country IS NOT NULL")
        format_counts = (
            _unpivot_features(labelled_df)
            .groupBy("country", "clue", "form")
            .agg(count("*").alias("form_rows"))
        )
        country_counts = labelled_df.groupBy("country").agg(
            count("*").alias("country_rows")
        )
        self._counts.replace(format_counts.join(country_counts, "country"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_country` and `confidence` to rows from `with_formats`; both are null without training data.

        Each distinct combination of formats is scored once, against the countries that match at least one of them.
        If none match, the prediction falls back to the most frequent country with confidence 0.
        """
        counts = self._counts.read()
        matched_counts = salted_join(
            _unpivot_features(df.select(*_FORMAT_COLUMNS).distinct()),
            counts,
            ["clue", "form"],
            "inner",
        )
        weight = col("country_rows") * math.prod(
            map(_format_likelihood, FEATURE_COLUMNS)
        )
        weights = matched_counts.groupBy(
            *_FORMAT_COLUMNS, "country", "country_rows"
        ).agg(weight.alias("weight"))
        predictions = weights.groupBy(*_FORMAT_COLUMNS).agg(
            expr("min_by(country, struct(-weight, country)) AS best"),
            expr("round(max(weight) / sum(weight), 6) AS share"),
        )
        fallback_country = counts.selectExpr(
            "min_by(country, struct(-country_rows, country))"
        ).scalar()
        scored_df = salted_join(df, predictions, _FORMAT_COLUMNS).withColumn(
            "predicted_country", coalesce("best", fallback_country)
        )
        confidence = when(isnotnull("predicted_country"), zeroifnull("share"))
        return scored_df.withColumn("confidence", confidence).drop("best", "share")
