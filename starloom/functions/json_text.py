"""Strict JSON parsing and serialization built on `from_json` and `to_json`.

By default, `from_json` accepts single quotes, ignores trailing content after the first value, and reformats decimals
in string fields, so that 0.0004 becomes "4.0E-4". It also rejects a document for an invalid value even if a later
duplicate key overrides it. The expressions here handle these cases. Only the rare documents that need it are parsed
a second time.

A `JsonSchema` describes the expected document: a dict is an object, a one-element list is an array, and a string is
the Spark type of a leaf field.
"""

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr

JsonSchema = dict | list | str

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'

# A random nonce prevents senders from forging internal field names and tags.
_NONCE = secrets.token_hex(8)
END_MARKER, _ITEMS, _CORRUPT = (
    f"{name}_{_NONCE}" for name in ("end", "items", "corrupt")
)
_STRING_TAG = f"s{_NONCE}"
_DECIMAL_TAG = f"d{_NONCE}"

_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Scans from colon to colon until one is followed by a decimal. This costs as much as searching for six field names.
_ANY_DECIMAL_MEMBER_PATTERN = (
    r'^(?:(?>[^:]*):(?: "|"|(?!\s*-?(?>\d+)[.eE][\d.eE+-]*\s*[,}])))*+(?>[^:]*):'
)
_MAX_PREFILTER_NAMES = 5


def leaf_types(schema: JsonSchema, path: str = "") -> dict[str, str]:
    """Map the dotted path of each leaf field in a schema to its type."""
    if isinstance(schema, str):
        return {path: schema}
    if isinstance(schema, list):
        return leaf_types(schema[0], path)
    types_by_path = {}
    for name, field in schema.items():
        types_by_path |= leaf_types(field, f"{path}.{name}" if path else name)
    return types_by_path


def _to_spark_type(schema: JsonSchema) -> str:
    if isinstance(schema, str):
        return schema
    if isinstance(schema, list):
        return f"array<{_to_spark_type(schema[0])}>"
    return (
        "struct<"
        + ", ".join(
            f"{name}: {_to_spark_type(field)}" for name, field in schema.items()
        )
        + ">"
    )


def _may_contain_decimal(text: str, field_names: Sequence[str]) -> str:
    if len(field_names) > _MAX_PREFILTER_NAMES:
        return f"{text} RLIKE r'{_ANY_DECIMAL_MEMBER_PATTERN}'"
    return " OR ".join(
        rf"""{text} RLIKE r'"{name}"\s*+:\s*+-?\d++[.eE]'""" for name in field_names
    )


def _quote_decimals(text: str, schema: dict) -> str:
    """Quote decimals in string fields. A cheaper prefilter skips the replacement for most documents."""
    string_fields = [
        path.rpartition(".")[2]
        for path, dtype in leaf_types(schema).items()
        if dtype == "string"
    ]
    if not string_fields:
        return text
    pattern = (
        rf'([{{,]\s*+"(?:{"|".join(string_fields)})"\s*+:\s*+)({_DECIMAL_PATTERN})'
    )
    return f"""IF({_may_contain_decimal(text, string_fields)}, regexp_replace({text}, r'{pattern}', '$1"$2"'), {text})"""


def _from_json(text: str, schema: JsonSchema, **options: str) -> str:
    options_sql = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (STRICT_JSON_OPTIONS | options).items()
    )
    return f"from_json({text}, '{_to_spark_type(schema)}', map({options_sql}))"


def _wrap_in_envelope(text: str, schema: dict) -> str:
    """Parse the text as the first of two array items. The end marker is second only if there is no trailing content."""
    envelope_schema = {_ITEMS: [{**schema, END_MARKER: "boolean"}], _CORRUPT: "string"}
    wrapped = f"""concat('{{"{_ITEMS}":[', {text}, ',{{"{END_MARKER}":true}}]}}')"""
    return _from_json(wrapped, envelope_schema, columnNameOfCorruptRecord=_CORRUPT)


def _is_valid_envelope(envelope: str) -> str:
    items = f"{envelope}.{_ITEMS}"
    return f"{envelope}.{_CORRUPT} IS NULL AND size({items}) = 2 AND get({items}, 1).{END_MARKER}"


def _tag_values(text: str) -> str:
    """Prefix each string value in well-formed JSON with a tag, and convert each decimal to a tagged string.

    The result can be parsed level by level without reformatting decimals or mistaking strings for nested JSON.
    """
    string_pattern = (
        rf'\G((?:(?>[^"]+)|{JSON_STRING_PATTERN}\s*:)*+)"({JSON_STRING_PATTERN[1:]})'
    )
    decimal_pattern = rf'\G((?:(?>[^"\d-]+)|{JSON_STRING_PATTERN}|-?\d++(?![.eE]))*+)({_DECIMAL_PATTERN})'
    tagged_strings = rf"""regexp_replace(btrim({text}, ' \t\r\n'), r'{string_pattern}', '$1"{_STRING_TAG}$2')"""
    return f"""regexp_replace({tagged_strings}, r'{decimal_pattern}', '$1"{_DECIMAL_TAG}$2"')"""


def _strip_tags(text: str, quote_pattern: str) -> str:
    """Remove the tags, along with the `quote_pattern` around decimals nested in a value's JSON text."""
    tag_pattern = rf"{quote_pattern}{_DECIMAL_TAG}([-+.\deE]++){quote_pattern}|{_DECIMAL_TAG}|{_STRING_TAG}"
    return f"regexp_replace({text}, r'{tag_pattern}', '$1')"


def _matches_schema(value: str, schema: JsonSchema) -> str:
    """Check whether a tagged value matches its schema, using only the last value of each duplicate key."""
    if schema == "int":
        return f"({value} IS NULL OR try_cast({value} AS int) IS NOT NULL)"
    if isinstance(schema, list):
        start_token = "["
        parts = _from_json(value, ["string"])
        checks = [_matches_schema("part", schema[0])]
    else:
        typed_fields = {
            name: field
            for name, field in schema.items()
            if field not in ("string", "variant")
        }
        start_token = "{"
        parts = f"array({_from_json(value, dict.fromkeys(typed_fields, 'string'))})"
        checks = [
            _matches_schema(f"part.{name}", field)
            for name, field in typed_fields.items()
        ]
    children_match = (
        f"forall({parts}, part -> {' AND '.join(checks)})" if checks else "true"
    )
    return f"({value} IS NULL OR startswith({value}, '{start_token}') AND {children_match})"


def _has_nested_text(value: str, schema: dict) -> str:
    """Check whether any string field of a parsed object starts like a JSON array or object."""
    array_fields = {
        name: field for name, field in schema.items() if isinstance(field, list)
    }
    leaf_fields = leaf_types(
        {name: field for name, field in schema.items() if name not in array_fields}
    )
    first_chars = ", ".join(
        f"ascii({value}.{path})"
        for path, dtype in leaf_fields.items()
        if dtype == "string"
    )
    checks = [
        f"exists({value}.{name}, item -> {_has_nested_text('item', item)})"
        for name, [item] in array_fields.items()
    ]
    return " OR ".join(
        [
            f"arrays_overlap(array({first_chars}), array(ascii('['), ascii('{{')))",
            *checks,
        ]
    )


def _extract_last_values(value: str, schema: JsonSchema) -> str:
    """Parse a tagged value that matches its schema level by level, skipping the overridden values of duplicate keys."""
    if isinstance(schema, str):
        return {
            "int": f"try_cast({value} AS int)",
            "variant": f"try_parse_json({value})",
        }.get(schema, value)
    if isinstance(schema, list):
        return f"transform({_from_json(value, ['string'])}, part -> {_extract_last_values('part', schema[0])})"
    fields_sql = ", ".join(
        f"{_extract_last_values(f'part.{name}', field)} AS {name}"
        for name, field in schema.items()
    )
    parsed_level = _from_json(value, dict.fromkeys(schema, "string"))
    return f"transform(array({parsed_level}), part -> IF(part IS NULL, NULL, struct({fields_sql})))[0]"


def _reparse(text: str, schema: dict) -> str:
    """Reparse an object, keeping the last value of each duplicate key and the original notation of nested decimals."""
    untagged = _strip_tags(f"to_json({_extract_last_values('tagged', schema)})", r'\\"')
    parsed = _from_json(untagged, {**schema, END_MARKER: "boolean"})
    is_well_formed = f"exists(array({_wrap_in_envelope(text, {})}), bare -> {_is_valid_envelope('bare')})"
    validated = f"transform(array({_tag_values(text)}), tagged -> IF({_matches_schema('tagged', schema)}, {parsed}, NULL))[0]"
    return f"IF({is_well_formed}, {validated}, NULL)"


def parse_with_envelope(text: str, schema: dict) -> Column:
    """Parse the JSON column named by `text`, wrapping it in an envelope to detect trailing content."""
    return expr(_wrap_in_envelope(_quote_decimals(text, schema), schema))


def unwrap_envelope(envelope: str, text: str, schema: dict) -> Column:
    """Return the object from `parse_with_envelope`; null unless the text is exactly one JSON object matching `schema`."""
    parsed = f"get({envelope}.{_ITEMS}, 0)"
    is_exact = f"{_is_valid_envelope(envelope)} AND ({_has_nested_text(parsed, schema)}) IS NOT TRUE"
    fallback = (
        f"WHEN {text} IS NOT NULL THEN {_reparse(text, schema)}" if schema else ""
    )
    return expr(f"CASE WHEN {is_exact} THEN {parsed} {fallback} END")


def extract_strings(text: str, paths: Mapping[str, Sequence[str | int]]) -> Column:
    """Extract a struct of strings from a column of well-formed JSON, given paths of keys and array indexes.

    A value is null if any step along its path is not the expected object or array.
    """

    def get_child(value: str, key: str | int) -> str:
        if isinstance(key, int):
            return f"get({_from_json(value, ['string'])}, {key})"
        return f"{_from_json(value, {f'`{key}`': 'string'})}.`{key}`"

    fields = (
        f"""{_strip_tags(reduce(get_child, path, "tagged"), '"')} AS {name}"""
        for name, path in paths.items()
    )
    return expr(
        f"transform(array({_tag_values(text)}), tagged -> struct({', '.join(fields)}))[0]"
    )


def strict_int(variant: str) -> Column:
    """Extract a 32-bit integer from a variant column. Quoted, fractional, out-of-range and other values give null."""
    return expr(
        f"IF(schema_of_variant({variant}) = 'BIGINT', try_variant_get({variant}, '$', 'int'), NULL)"
    )


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return expr(
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )
