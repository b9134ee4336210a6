"""Export warehouse users to a new topic, or to a table for analysts who must not see credentials."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, xxhash64, year

from starloom.functions.text import email_domain
from starloom.model import CONTACT, DATE_FIELDS, DATE_OF_BIRTH, LOCATION, REGISTER
from starloom.operators.messages import encode_message
from starloom.operators.star import StarReader, denormalize_profiles
from starloom.sources.tables import VersionedTable
from starloom.sources.topics import Topic


def republish(warehouse: StarReader, topic: Topic) -> None:
    """Publish one message per stored user, encoded so that the profile round-trips through a consumer unchanged."""
    timestamp_cols = {
        name: expr(f"concat(CAST({name} AS string), 'T00:00:00.000Z')")
        for name in DATE_FIELDS
    }
    profiles = denormalize_profiles(warehouse).withColumns(timestamp_cols)
    messages = profiles.select(
        xxhash64("user_id").alias("source_id"), encode_message().alias("msg_value")
    )
    topic.publish(messages, f"republish-{uuid.uuid4().hex}")


def analyst_export_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the analyst export table, partitioned by registration year.

    The schema excludes credentials, phone numbers, streets and full email addresses.
    """
    string_fields = dict.fromkeys(
        ("user_id", "gender", "nationality", "country", "state", "city"), "string"
    )
    schema = {
        **string_fields,
        "birth_year": "int",
        "email_domain": "string",
        "registration_year": "int",
    }
    return VersionedTable(spark, path, schema, partition_by=["registration_year"])


def export_for_analysts(warehouse: StarReader, export: VersionedTable) -> list[str]:
    """Overwrite an `analyst_export_table`. The login table is never read.

    Returns the superseded folders from earlier exports. They are no longer read, and the owner is responsible for
    deleting them.
    """
    generalized_cols = {
        "birth_year": year("dob"),
        "email_domain": email_domain("email"),
        "registration_year": year("registered_date"),
    }
    users = denormalize_profiles(
        warehouse, [LOCATION, CONTACT, REGISTER, DATE_OF_BIRTH]
    ).withColumns(generalized_cols)
    # Range partitioning writes a small year to one file while still splitting a large year across tasks.
    export.replace(
        users.select(*export.schema).repartitionByRange("registration_year", "user_id")
    )
    return export.superseded()
