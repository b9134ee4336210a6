"""Add and backfill new profile columns in the user table."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, when

from starloom.functions.json_text import extract_strings
from starloom.model import USER
from starloom.operators.keyed import first_per_key
from starloom.operators.validation import Rule, filter_accepted, validate_responses
from starloom.sources.warehouse import ParquetWarehouse

SOURCE_COLUMN = "source_response_id"


def backfill_columns(
    responses: DataFrame,
    warehouse: ParquetWarehouse,
    paths: Mapping[str, str],
    rules: Sequence[Rule] | None = None,
) -> None:
    """Add and backfill a string column in the user table for each entry in `paths`, e.g. {"first_name": "name.first"}.

    Values come from each user's valid response with the lowest id, which is stored as `source_response_id`. They
    stay null for users with no valid response and for users loaded later. Rerunning backfills those users and leaves
    the others unchanged, unless a response with a lower id has arrived.
    """
    for name, path in paths.items():
        if name in (*USER.columns, SOURCE_COLUMN) or not re.fullmatch(
            r"[a-z]\w* [\w.-]+", f"{name} {path}"
        ):
            raise ValueError(f"cannot add a column {name!r} for the path {path!r}")
    values = extract_strings(
        "body", {name: ["results", 0, *path.split(".")] for name, path in paths.items()}
    )
    valid_df = filter_accepted(validate_responses(responses, rules=rules)).select(
        USER.key, "response_id", values.alias("values")
    )
    source_df = first_per_key(valid_df, [USER.key], ["response_id"]).toDF(
        USER.key, "_source", "_values"
    )

    warehouse.add_columns(
        USER, {**dict.fromkeys(paths, "string"), SOURCE_COLUMN: "bigint"}
    )
    should_update = col("_source") == least("_source", SOURCE_COLUMN)
    updates = {
        name: when(should_update, col(f"_values.{name}")).otherwise(col(name))
        for name in paths
    }
    users = warehouse.read(USER).join(source_df, USER.key, "left")
    warehouse.replace(
        USER,
        users.withColumns({**updates, SOURCE_COLUMN: least("_source", SOURCE_COLUMN)}),
    )
