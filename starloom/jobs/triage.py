"""Validate responses as a batch job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.model import MESSAGE_SCHEMA, REJECT_SCHEMA
from starloom.operators.validation import Rule, validate_responses
from starloom.sources.tables import VersionedTable


def triage_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of flattened records, partitioned into `status=accepted` and `status=rejected`.

    Rejected records retain their body and reject reason.
    """
    return VersionedTable(
        spark,
        path,
        {**REJECT_SCHEMA, **MESSAGE_SCHEMA, "status": "string"},
        partition_by=["status"],
    )


def triage_responses(
    responses: DataFrame,
    path: str,
    as_of: date | None = None,
    rules: Sequence[Rule] | None = None,
) -> None:
    """Validate responses into `triage_table`. A single write ensures the two partitions add up to the input."""
    routing_cols = {
        "status": expr("IF(reject_reason IS NULL, 'accepted', 'rejected')"),
        "body": expr("IF(reject_reason IS NULL, NULL, body)"),
    }
    triage_table(responses.sparkSession, path).replace(
        validate_responses(responses, as_of, rules).withColumns(routing_cols)
    )
