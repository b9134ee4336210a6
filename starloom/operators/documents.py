"""Parse JSON documents against a known schema, or inspect their structure for schema discovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_keys

from starloom.functions.barriers import evaluate_once, expand_struct
from starloom.functions.json_shapes import (
    json_skeleton,
    skeleton_members,
    skeleton_type,
)
from starloom.functions.json_text import (
    END_MARKER,
    unwrap_envelope,
    parse_with_envelope,
)


def _with_document(df: DataFrame, text: Column, schema: dict) -> DataFrame:
    enveloped = df.withColumn("_text", text).withColumn(
        "_envelope", parse_with_envelope("_text", schema)
    )
    return enveloped.withColumn(
        "_document", unwrap_envelope("_envelope", "_text", schema)
    ).drop("_text", "_envelope")


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: dict
) -> DataFrame:
    """Parse `text` into the struct `output_col`; null unless it is exactly one JSON object matching `schema`."""
    return (
        _with_document(df, text, schema)
        .withColumn(output_col, evaluate_once(col("_document")))
        .drop("_document")
    )


def with_parsed_fields(df: DataFrame, text: Column, schema: dict) -> DataFrame:
    """Like `with_parsed_json`, but add one column per top-level field instead of a struct."""
    return (
        _with_document(df, text, schema)
        .select("*", expand_struct(col("_document")))
        .drop("_document", END_MARKER)
    )


def with_json_skeletons(df: DataFrame, text: Column) -> DataFrame:
    """Keep rows whose `text` is exactly one JSON object, and add that object's `skeleton`."""
    objects = (
        with_parsed_json(df, "_object", text, {})
        .filter("_object IS NOT NULL")
        .drop("_object")
    )
    return objects.withColumn("skeleton", json_skeleton(text))


def explode_members(objects: DataFrame) -> DataFrame:
    """Explode each object's `skeleton` into one row per member, with its `name`, `json_type` and nested `skeleton`.

    If an object has duplicate keys, only the last value is kept.
    """
    deduplicated_members = """
        IF(size(array_distinct(_names)) = size(_names),
           map_entries(_members),
           filter(map_entries(_members), (member, place) ->
                  place = size(_names) - array_position(reverse(_names), member.key)))"""
    parsed = objects.withColumn("_members", skeleton_members("skeleton")).withColumn(
        "_names", map_keys("_members")
    )
    members = parsed.drop("skeleton").selectExpr(
        "*", f"inline({deduplicated_members}) AS (name, skeleton)"
    )
    return members.drop("_members", "_names").withColumn(
        "json_type", skeleton_type("skeleton")
    )
