"""Demographic and geographic user reports for dashboards.

User counts are pre-aggregated by key before joining a dimension, so a widely shared address is one row in the join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
)

from starloom.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from starloom.functions.text import email_domain
from starloom.model import (
    ARRIVAL_COLUMNS,
    DATE_OF_BIRTH,
    LOCATION,
    REGISTER,
    USER,
    Table,
)
from starloom.operators.keyed import last_per_key
from starloom.operators.messages import decode_user_records
from starloom.operators.places import filter_valid_coordinates
from starloom.operators.star import StarReader, denormalize_profiles
from starloom.sources.folders import stage

# The quantile rank error is at most 1 / accuracy of a country's user count.
_QUANTILE_ACCURACY = 1000


def _count_users_by(
    warehouse: StarReader, dimension: Table, *columns: str
) -> DataFrame:
    return (
        warehouse.read(USER)
        .groupBy(dimension.key, *columns)
        .agg(count("*").alias("users"))
    )


def age_cube(warehouse: StarReader) -> DataFrame:
    """Cube user count and mean age by gender, nationality and age band; `rolled_up` marks subtotals."""
    ages_df = (
        warehouse.read(DATE_OF_BIRTH)
        .filter("age >= 0")
        .selectExpr("dob_id", "age", "age - age % 10 AS age_band")
    )
    dimensions = ("gender", "nationality", "age_band")
    user_counts_df = _count_users_by(
        warehouse, DATE_OF_BIRTH, "gender", "nationality"
    ).join(ages_df, "dob_id", "left")
    age_counts_df = user_counts_df.groupBy(*dimensions, "age").agg(
        F.sum("users").alias("users")
    )
    cube_df = age_counts_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("users").alias("users"),
        expr("sum(age * users) / sum(IF(age IS NULL, NULL, users)) AS mean_age"),
    )
    return cube_df.select("rolled_up", *dimensions, "users", "mean_age")


def monthly_cohorts(warehouse: StarReader) -> DataFrame:
    """Count registrations by nationality and month, with the running total and the previous month's count."""
    months_df = (
        warehouse.read(REGISTER)
        .selectExpr("registered_id", "trunc(registered_date, 'month') AS cohort_month")
        .dropna()
    )
    user_counts_df = _count_users_by(warehouse, REGISTER, "nationality").join(
        months_df, "registered_id"
    )
    cohorts_df = user_counts_df.groupBy("nationality", "cohort_month").agg(
        F.sum("users").alias("users")
    )
    month_window = Window.partitionBy("nationality").orderBy(
        expr("year(cohort_month) * 12 + month(cohort_month)")
    )
    return cohorts_df.withColumns(
        {
            "cumulative_users": F.sum("users").over(month_window),
            "previous_month_users": coalesce(
                F.sum("users").over(month_window.rangeBetween(-1, -1)), lit(0)
            ),
        }
    )


def largest_cities(warehouse: StarReader, top_n: int = 10) -> DataFrame:
    """Return each country's `top_n` cities by user count, with their share of the country's users."""
    city_columns = ("country", "state", "city")
    addresses_df = (
        warehouse.read(LOCATION).select("location_id", *city_columns).dropna()
    )
    city_counts_df = (
        _count_users_by(warehouse, LOCATION)
        .join(addresses_df, "location_id")
        .groupBy(*city_columns)
        .agg(F.sum("users").alias("users"))
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("users"), "state", "city")
    )
    top_cities_df = city_counts_df.withColumn("city_rank", rank).filter(
        col("city_rank") <= top_n
    )
    country_totals_df = city_counts_df.groupBy("country").agg(
        F.sum("users").alias("country_users")
    )
    return top_cities_df.join(country_totals_df, "country").selectExpr(
        "country",
        "city_rank",
        "state",
        "city",
        "users",
        "users / country_users AS country_share",
    )


def users_per_cell(warehouse: StarReader) -> DataFrame:
    """Count users and addresses per one-degree grid cell, with each cell's share of users with valid coordinates."""
    location_cells_df = filter_valid_coordinates(warehouse.read(LOCATION)).selectExpr(
        "location_id",
        f"int(floor(least(latitude, {MAX_LATITUDE - 1}))) AS cell_latitude",
        f"int(floor(least(longitude, {MAX_LONGITUDE - 1}))) AS cell_longitude",
    )
    by_cell = (
        _count_users_by(warehouse, LOCATION)
        .join(location_cells_df, "location_id")
        .groupBy("cell_latitude", "cell_longitude")
    )
    counts_df = stage(
        by_cell.agg(F.sum("users").alias("users"), count("*").alias("locations"))
    )
    return counts_df.withColumn(
        "user_share", col("users") / counts_df.agg(F.sum("users")).scalar()
    )


def age_quantiles(warehouse: StarReader, as_of: date) -> DataFrame:
    """Return each country's user count and approximate 10th, 50th and 90th percentiles of age in days."""
    age_days = datediff(lit(as_of.isoformat()).cast("date"), "dob")
    users_df = denormalize_profiles(warehouse, [DATE_OF_BIRTH, LOCATION]).withColumn(
        "days", age_days
    )
    by_country = users_df.filter("country IS NOT NULL AND days >= 0").groupBy("country")
    quantiles = percentile_approx("days", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    quantiles_df = by_country.agg(count("*").alias("users"), quantiles.alias("days"))
    return quantiles_df.selectExpr(
        "country",
        "users",
        "days[0] AS p10_days",
        "days[1] AS p50_days",
        "days[2] AS p90_days",
    )


def email_domains(messages_df: DataFrame) -> DataFrame:
    """Count users by their latest nationality and email domain, with each domain's share of the nationality."""
    latest_df = last_per_key(
        decode_user_records(messages_df, ["nationality", "email"]),
        ["user_id"],
        ARRIVAL_COLUMNS,
    )
    grouped = latest_df.groupBy(
        "nationality", email_domain("email").alias("email_domain")
    )
    domain_counts_df = stage(grouped.agg(count("*").alias("users")))
    totals_df = domain_counts_df.groupBy(col("nationality").alias("group")).agg(
        F.sum("users").alias("group_users")
    )
    joined_df = domain_counts_df.join(totals_df, expr("nationality <=> group"))
    return joined_df.selectExpr(
        "nationality",
        "email_domain",
        "users",
        "users / group_users AS nationality_share",
    )
