"""Parse API responses and flatten them into profile records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from starloom.functions.barriers import expand_struct
from starloom.functions.dates import calendar_years_since, producer_instant, utc_date
from starloom.functions.keys import surrogate_key
from starloom.functions.text import join_words
from starloom.model import RESPONSE_BODY_SCHEMA
from starloom.operators.documents import with_parsed_json

# Maps each directly copied column to its source path in the nested profile.
COPIED_FIELDS = {
    "user_id": "login.uuid",
    "login_id": "login.uuid",
    "gender": "gender",
    "nationality": "nat",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "coordinates_latitude": "location.coordinates.latitude",
    "coordinates_longitude": "location.coordinates.longitude",
    "phone": "phone",
    "cell": "cell",
    "email": "email",
    "username": "login.username",
    "password": "login.password",
    "salt": "login.salt",
    "md5": "login.md5",
    "sha1": "login.sha1",
    "sha256": "login.sha256",
    "registered_date": "registered.date",
    "dob": "dob.date",
    "age": "dob.age",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body, adding `results`, `profile` (the first result) and `outcome`.

    The outcome is `no_body`, `corrupt` (not a single JSON object matching the schema), `no_result` or `ok`.
    `profile` is null unless the outcome is `ok`. Malformed bodies never fail the job.
    """
    parsed = with_parsed_json(responses, "_body", col("body"), RESPONSE_BODY_SCHEMA)
    outcome_sql = r"""
        CASE WHEN get(_body.results, 0) IS NOT NULL THEN 'ok'
             WHEN _body IS NOT NULL THEN 'no_result'
             WHEN body RLIKE r'(?U)\S' THEN 'corrupt'
             ELSE 'no_body' END AS outcome"""
    return parsed.selectExpr(
        "*", "_body.results", "get(_body.results, 0) AS profile", outcome_sql
    ).drop("_body")


def extract_first_profiles(responses: DataFrame) -> DataFrame:
    """Extract each response's first result as `profile`, dropping responses without one."""
    return parse_responses(responses).filter("profile IS NOT NULL")


def explode_profiles(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per non-null result, adding `result_index` and `profile`."""
    parsed = parse_responses(responses).drop("profile")
    return parsed.select(
        "*", posexplode("results").alias("result_index", "profile")
    ).filter("profile IS NOT NULL")


def natural_key_columns() -> dict[str, Column]:
    """Map each surrogate key of a flattened profile to its natural key expression."""
    return {
        "dob_id": col("dob"),
        "registered_id": col("registered_date"),
        "location_id": join_words("street", "postcode"),
        "contact_id": col("phone"),
    }


def flatten_profiles(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the 28 flattened fields of the nested `profile` column. Missing nested fields become null."""
    fields_sql = ", ".join(
        f"profile.{path} AS {name}" for name, path in COPIED_FIELDS.items()
    )
    flattened = df.select("*", expand_struct(expr(f"struct({fields_sql})")))
    street = join_words(
        "profile.location.street.number", "profile.location.street.name"
    )
    tenure = calendar_years_since(
        utc_date(producer_instant(col("registered_date"))), as_of
    )
    surrogate_keys = {
        name: surrogate_key(natural_key)
        for name, natural_key in natural_key_columns().items()
    }
    return flattened.withColumns(
        {"street": street, "years_since_registration": tenure}
    ).withColumns(surrogate_keys)
