"""Schema inference for JSON documents of unknown structure.

A skeleton is a document with its values replaced by placeholders. Billions of documents share a few skeletons, so
the expensive traversal of field names and types runs once per skeleton.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, get, regexp_replace, udf, when

from starloom.functions.json_text import JSON_STRING_PATTERN, STRICT_JSON_OPTIONS


def json_skeleton(text: Column | str) -> Column:
    """Replace each string value in well-formed JSON with "" and each run of digits with 1, preserving keys."""
    string_value_pattern = (
        rf'\G((?:(?>[^"]+)|{JSON_STRING_PATTERN}\s*:)*+){JSON_STRING_PATTERN}'
    )
    digits_pattern = rf'\G((?:(?>[^"\d-]+)|{JSON_STRING_PATTERN})*+)-?\d+'
    return regexp_replace(
        regexp_replace(text, string_value_pattern, '$1""'), digits_pattern, r"$1\1"
    )


def skeleton_members(object_skeleton: Column | str) -> Column:
    """Map an object's keys to the skeletons of their values, preserving duplicate keys in order."""
    return from_json(object_skeleton, "map<string, string>", STRICT_JSON_OPTIONS)


def skeleton_type(column: str) -> Column:
    """Return the JSON type of a field's value, classifying numbers as `integer` or `decimal` by their notation."""
    return expr(f"""
        CASE WHEN {column} IS NULL THEN 'null'
             WHEN {column} = '' THEN 'string'
             WHEN {column} = '1' THEN 'integer'
             WHEN {column} IN ('true', 'false') THEN 'boolean'
             WHEN startswith({column}, '[') THEN 'array'
             WHEN startswith({column}, '{{') THEN 'object'
             ELSE 'decimal' END""")


def first_skeleton_object(array_skeleton: Column | str) -> Column:
    """Return the skeleton of an array's first element, or null if it is not an object."""
    first_element = get(
        from_json(array_skeleton, "array<string>", STRICT_JSON_OPTIONS), 0
    )
    return when(first_element.startswith("{"), first_element)


def skeleton_paths(object_skeleton: Column | str) -> Column:
    """Return the distinct (`json_path`, `json_type`) pairs in an object and its nested objects, at any depth."""

    @udf("array<struct<json_path: string, json_type: string>>", useArrow=True)
    def extract_paths(text: str | None) -> list[tuple[str, str]]:
        types = {
            str: "string",
            int: "integer",
            float: "decimal",
            bool: "boolean",
            list: "array",
            dict: "object",
        }
        paths = set()
        stack = [("", json.loads(text or "{}"))]
        while stack:
            prefix, fields = stack.pop()
            paths.update(
                (prefix + name, types.get(type(value), "null"))
                for name, value in fields.items()
            )
            stack += [
                (f"{prefix}{name}.", value)
                for name, value in fields.items()
                if isinstance(value, dict)
            ]
        return sorted(paths)

    return extract_paths(object_skeleton)
