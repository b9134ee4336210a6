"""Queries for exports, dashboards, account matching and ML models."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.countries import FEATURE_COLUMNS, CountryModel, with_formats
from starloom.jobs.exports import analyst_export_table, export_for_analysts
from starloom.jobs.segments import GeoSegments
from starloom.model import CONTACT, LOCATION
from starloom.operators.star import denormalize_profiles
from starloom.reports import audience, identity
from starloom.sources.dataset import Dataset
from starloom.sources.folders import stage, new_work_dir


def credential_free_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored users without identifying fields or credentials, and read the export back."""
    export = analyst_export_table(spark, new_work_dir(spark))
    export_for_analysts(Dataset(spark, data_dir), export)
    return export.read()


def demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored users by gender, nationality and age band, with all subtotals."""
    return audience.age_cube(Dataset(spark, data_dir))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly registrations and cumulative user counts per nationality."""
    return audience.monthly_cohorts(Dataset(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities in each country by number of stored users."""
    return audience.largest_cities(Dataset(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users per one-degree grid cell for a density map."""
    return audience.users_per_cell(Dataset(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate age quantiles of stored users per country."""
    dataset = Dataset(spark, data_dir)
    return audience.age_quantiles(dataset, dataset.as_of)


def email_domain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of users' current email domains per nationality."""
    return audience.email_domains(Dataset(spark, data_dir).messages())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared phone numbers or emails."""
    return identity.cluster_linked_accounts(Dataset(spark, data_dir).messages())


def near_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: same date of birth and city, and a nearly identical username."""
    return identity.find_duplicate_accounts(Dataset(spark, data_dir))


def geo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twenty geographic segments and assign each stored address to one."""
    locations = Dataset(spark, data_dir).read(LOCATION)
    model = GeoSegments(spark, new_work_dir(spark))
    model.learn(locations)
    return model.assign(locations)


def country_from_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every stored user's country. Users whose ID ends in 0, 1 or 2 are held out from training."""
    split = """CASE WHEN country IS NULL THEN 'unlabelled'
                    WHEN right(user_id, 1) IN ('0', '1', '2') THEN 'test'
                    ELSE 'train' END AS data_split"""
    profiles = denormalize_profiles(Dataset(spark, data_dir), [LOCATION, CONTACT])
    users = stage(
        with_formats(
            profiles.selectExpr("user_id", split, "country", *FEATURE_COLUMNS)
        ).drop(*FEATURE_COLUMNS)
    )
    model = CountryModel(spark, new_work_dir(spark))
    model.train(users.filter("data_split = 'train'"))
    return model.predict(users).select(
        "user_id", "data_split", "country", "predicted_country", "confidence"
    )
