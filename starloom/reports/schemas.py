"""Schema drift reports comparing observed fields and JSON types with the declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from starloom.functions.json_shapes import first_skeleton_object, skeleton_paths
from starloom.functions.json_text import leaf_types
from starloom.model import ARRIVAL_COLUMNS, MESSAGE_SCHEMA, NESTED_PROFILE_SCHEMA
from starloom.operators.documents import explode_members, with_json_skeletons
from starloom.operators.messages import decode_utf8


def infer_message_fields(messages: DataFrame) -> DataFrame:
    """Return each top-level field and JSON type on the topic, with its declared type and first and last seen times."""
    shapes = (
        with_json_skeletons(messages, decode_utf8("msg_value"))
        .select(*ARRIVAL_COLUMNS, "skeleton")
        .distinct()
        .groupBy("skeleton")
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{data_type}'"
        for name, data_type in MESSAGE_SCHEMA.items()
    )
    fields = explode_members(shapes).selectExpr(
        "*", "name AS field_name", f"CASE name {when_clauses} END AS declared_type"
    )
    return fields.groupBy("field_name", "json_type", "declared_type").agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def _first_result_shapes(responses: DataFrame) -> DataFrame:
    """Return the first result's skeleton, the response count and the first response ID per distinct body skeleton."""
    body_shapes = (
        with_json_skeletons(responses, col("body"))
        .groupBy("skeleton")
        .agg(
            count("*").alias("responses"),
            F.min("response_id").alias("first_response_id"),
        )
    )
    results = explode_members(body_shapes).filter(
        "name = 'results' AND json_type = 'array'"
    )
    first_result = first_skeleton_object("skeleton").alias("skeleton")
    return results.select("responses", "first_response_id", first_result).dropna()


def infer_profile_paths(responses: DataFrame) -> DataFrame:
    """Return each nested path and JSON type in the responses' first results, and whether the pipeline reads it.

    Traversal runs once per distinct shape rather than per response, in a single pass regardless of nesting depth.
    """
    paths = _first_result_shapes(responses).select(
        "*", inline(skeleton_paths("skeleton"))
    )
    return paths.groupBy("json_path", "json_type").agg(
        F.sum("responses").alias("responses"),
        F.min("first_response_id").alias("first_response_id"),
        col("json_path").isin(*leaf_types(NESTED_PROFILE_SCHEMA)).alias("is_read"),
    )
