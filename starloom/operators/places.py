"""Parse and validate geographic coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.functions.barriers import expand_struct
from starloom.functions.geo import DEGREE_LIMITS, in_range, parse_degrees


def with_parsed_coordinates(df: DataFrame) -> DataFrame:
    """Add numeric `latitude` and `longitude` columns, null where the coordinate string is not a number."""
    coordinate_cols = (
        parse_degrees(col(f"coordinates_{axis}")).alias(axis) for axis in DEGREE_LIMITS
    )
    return df.select("*", expand_struct(struct(*coordinate_cols)))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates parse to in-range numbers, adding them as `latitude` and `longitude`.

    Invalid values are set to null before filtering, as the optimizer may evaluate a later cast ahead of the filter.
    """
    validated_cols = {
        axis: when(in_range(axis, limit), col(axis))
        for axis, limit in DEGREE_LIMITS.items()
    }
    return (
        with_parsed_coordinates(df)
        .withColumns(validated_cols)
        .dropna(subset=list(validated_cols))
    )
