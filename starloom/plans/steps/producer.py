"""Individual producer steps, each run over all API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import producer_instant
from starloom.functions.json_text import leaf_types
from starloom.functions.text import any_null, null_column_names
from starloom.model import NESTED_PROFILE_SCHEMA, REQUIRED_FIELDS
from starloom.operators import validation
from starloom.operators.messages import encode_message
from starloom.operators.places import with_parsed_coordinates
from starloom.operators.profiles import extract_first_profiles, flatten_profiles
from starloom.operators.validation import filter_valid
from starloom.sources.dataset import Dataset
from starloom.sources.folders import new_work_dir
from starloom.sources.topics import FolderTopic

_COORDINATES = ("coordinates_latitude", "coordinates_longitude")


def _load_flat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return flatten_profiles(extract_first_profiles(dataset.responses()), dataset.as_of)


def first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 23 leaf fields of each usable response's first result, named after their paths."""
    columns = (
        f"profile.{path} AS {path.replace('.', '_')}"
        for path in leaf_types(NESTED_PROFILE_SCHEMA)
    )
    return extract_first_profiles(Dataset(spark, data_dir).responses()).selectExpr(
        "response_id", *columns
    )


def street_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's house number, street name and concatenated street address."""
    return _load_flat_profiles(spark, data_dir).select(
        "response_id", "profile.location.street.*", "street"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three surrogate keys derived from a single column, each with its source value."""
    source_and_key_columns = (
        "dob",
        "dob_id",
        "registered_date",
        "registered_id",
        "phone",
        "contact_id",
    )
    return _load_flat_profiles(spark, data_dir).select(
        "response_id", *source_and_key_columns
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location key with the street and postcode it is derived from."""
    return _load_flat_profiles(spark, data_dir).select(
        "response_id", "street", "postcode", "location_id"
    )


def parse_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registration date with the producer's rules; a null result rejects the profile."""
    registered_at = producer_instant(col("registered_date")).alias("registered_at")
    return _load_flat_profiles(spark, data_dir).select(
        "response_id", "registered_date", registered_at
    )


def years_since_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's tenure in calendar years."""
    return _load_flat_profiles(spark, data_dir).select(
        "response_id", "registered_date", "years_since_registration"
    )


def parse_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's raw coordinate strings and their parsed numeric values."""
    return with_parsed_coordinates(_load_flat_profiles(spark, data_dir)).select(
        "response_id", *_COORDINATES, "latitude", "longitude"
    )


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete profiles with the names of their null required fields."""
    incomplete_df = _load_flat_profiles(spark, data_dir).filter(
        any_null(REQUIRED_FIELDS)
    )
    return incomplete_df.select(
        "response_id", null_column_names(REQUIRED_FIELDS).alias("missing_fields")
    )


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that pass the completeness rule."""
    return filter_valid(
        _load_flat_profiles(spark, data_dir), validation.completeness_rules()
    ).select("response_id", "user_id")


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that pass the age rule. Nulls are handled by the completeness rule."""
    return filter_valid(
        _load_flat_profiles(spark, data_dir), validation.age_rules()
    ).select("response_id", "age")


def filter_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that pass the coordinate rules. Nulls are handled by the completeness rule."""
    return filter_valid(
        _load_flat_profiles(spark, data_dir), validation.coordinate_rules()
    ).select("response_id", *_COORDINATES)


def filter_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that pass the email rule. Nulls are handled by the completeness rule."""
    return filter_valid(
        _load_flat_profiles(spark, data_dir), validation.email_rules()
    ).select("response_id", "email")


def isolate_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses rejected for an unparseable body, date or coordinate, with their raw bodies."""
    has_parse_error = col("reject_reason").isin(
        "malformed_response", "bad_registered_date", "unparseable_coordinates"
    )
    validated_df = validation.validate_responses(Dataset(spark, data_dir).responses())
    return validated_df.filter(has_parse_error).select(
        "response_id", "http_status", "outcome", "reject_reason", "body"
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid profile to its JSON message payload, as bytes."""
    dataset = Dataset(spark, data_dir)
    valid_df = validation.filter_accepted(
        validation.validate_responses(dataset.responses(), dataset.as_of)
    )
    return valid_df.select(
        col("response_id").alias("source_id"), encode_message().alias("msg_value")
    )


def publish_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid profiles in one batch and read the messages back from the topic."""
    topic = FolderTopic(spark, new_work_dir(spark))
    topic.publish(json_encode(spark, data_dir), "all")
    return topic.read().select("source_id", "topic", "msg_key", "msg_value")
