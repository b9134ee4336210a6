"""Tests that decoding and schema inference match Python's JSON parser on edge-case documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starloom.model import MESSAGE_SCHEMA, PROFILE_FIELDS, RESPONSE_BODY_SCHEMA
from starloom.operators.messages import decode_messages, encode_message
from starloom.operators.profiles import parse_responses
from starloom.reports.schemas import infer_message_fields, infer_profile_paths
from tests.feed import (
    bag,
    make_df,
    make_message,
    messages,
    profile,
    record,
    make_response,
    responses,
)
from tests.strict_json import (
    as_int,
    as_text,
    maybe_corrupt_json,
    parse_json_object,
    render_json_object,
    random_json_value,
    get_json_type_name,
)


class SchemaMismatchError(Exception):
    """Raised when a value's type does not match the schema."""


def conform_to_schema(value, schema):
    if value is None or schema == "string":
        return as_text(value)
    if schema == "int" and as_int(value) is not None:
        return as_int(value)
    if isinstance(schema, list) and isinstance(value, list):
        return [conform_to_schema(element, schema[0]) for element in value]
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    raise SchemaMismatchError


def random_json_for_schema(rng, schema):
    if schema == "string" or rng.random() < 0.03:
        return random_json_value(rng)
    if schema == "int":
        return "34"
    if isinstance(schema, list):
        return (
            "["
            + ", ".join(
                random_json_for_schema(rng, schema[0])
                for _ in range(rng.choice([0, 1, 1, 1, 2]))
            )
            + "]"
        )
    names = [name for name in schema if rng.random() < 0.9]
    names += [name for name in schema if rng.random() < 0.1]
    overridden = [
        (name, random_json_value(rng)) for name in names if rng.random() < 0.1
    ]
    unknown = [("extra", random_json_value(rng))] * rng.randrange(2)
    return render_json_object(
        rng,
        overridden
        + [(name, random_json_for_schema(rng, schema[name])) for name in names]
        + unknown,
    )


@pytest.fixture(scope="module")
def values(sample_data):
    """Return random and deliberately corrupted message values, plus those from the sample topic."""
    rng = random.Random(1)
    names = [*PROFILE_FIELDS, "age", "user_id", "User_id", "other", "field2", ""]

    def random_payload():
        members = [
            (name, random_json_value(rng))
            for name in rng.choices(names, k=rng.randrange(12))
        ]
        return maybe_corrupt_json(rng, render_json_object(rng, members)).encode()

    unparseable = [
        None,
        b"",
        b" ",
        b'{"city": "\xff"}',
        '{"city": "a"}'.encode("utf-16"),
    ]
    samples = pq.read_table(f"{sample_data}/topic_messages.parquet")[
        "msg_value"
    ].to_pylist()
    return [*unparseable, *(random_payload() for _ in range(1500)), *samples]


@pytest.fixture(scope="module")
def bodies(sample_data):
    """Return random and deliberately corrupted response bodies, plus those from the sample data."""
    rng = random.Random(2)
    samples = pq.read_table(f"{sample_data}/api_responses.parquet")["body"].to_pylist()
    return [
        None,
        "",
        " \n\t",
        *(
            maybe_corrupt_json(rng, random_json_for_schema(rng, RESPONSE_BODY_SCHEMA))
            for _ in range(1000)
        ),
        *samples,
    ]


@pytest.mark.parametrize(
    "fields", [PROFILE_FIELDS, ("user_id", "city", "age"), ("age",)]
)
def test_message_decoding_matches_python_parser(spark, values, fields):
    topic = messages(
        spark, *(make_message(offset, value) for offset, value in enumerate(values))
    )
    for row in decode_messages(topic, fields).collect():
        members = parse_json_object(values[row.msg_offset]) or {}
        expected = [
            (as_int if MESSAGE_SCHEMA[name] == "int" else as_text)(members.get(name))
            for name in fields
        ]
        assert [row[name] for name in fields] == expected, values[row.msg_offset]


def test_response_parsing_matches_python_parser(spark, bodies):
    def parse_with_python(text):
        if not (text or "").strip():
            return "no_body", None
        try:
            parsed = conform_to_schema(parse_json_object(text), RESPONSE_BODY_SCHEMA)
        except SchemaMismatchError:
            parsed = None
        if parsed is None:
            return "corrupt", None
        return (
            "ok" if parsed["results"] and parsed["results"][0] else "no_result"
        ), parsed["results"]

    rows = parse_responses(
        responses(spark, *(make_response(n, text) for n, text in enumerate(bodies)))
    ).collect()
    assert {row.outcome for row in rows} == {"ok", "no_result", "corrupt", "no_body"}
    for row in rows:
        assert (
            row.outcome,
            row.asDict(recursive=True)["results"],
        ) == parse_with_python(row.body), row.body


@pytest.mark.parametrize("fields", [PROFILE_FIELDS, ("user_id", "city", "age")])
def test_decoding_rejects_json_injection_and_preserves_nested_values(spark, fields):
    expected = {
        '{"user_id":"a"}],"items":[{"user_id":"b"}': (None, None, None),
        '{"user_id":"a"},{"_end_of_document":true}': (None, None, None),
        '{"user_id":"a","_end_of_document":"x"}': ("a", None, None),
        '{"city":[0.0004,1.50],"age":3}': (None, "[0.0004,1.50]", 3),
        '{"city":{"postcode":1.50},"user_id":1.50,"age":3.0}': (
            "1.50",
            '{"postcode":1.50}',
            None,
        ),
        '{"user_id":"a","age":{"x":1,"x":2}}': ("a", None, None),
        '{"age":3,"age":{"x":1,"x":2},"city":"[1.50"}': (None, "[1.50", None),
    }
    topic = messages(
        spark,
        *(make_message(offset, text.encode()) for offset, text in enumerate(expected)),
    )
    assert decode_messages(topic, fields).select(
        "user_id", "city", "age"
    ).collect() == list(expected.values())


def test_only_last_value_of_duplicate_key_must_match_schema(spark):
    expected = {
        '{"results":[{"dob":{"age":"34","age":34}}]}': ("ok", 34),
        '{"results":[{"dob":{"age":34,"age":"34"}}]}': ("corrupt", None),
        '{"results":"x","results":[{"dob":{"age":34}}]}': ("ok", 34),
        '{"results":[{"dob":{"age":34}}],"results":"[{}]"}': ("corrupt", None),
        '{"results":"x","results":null}': ("no_result", None),
        '{"results":[{}]},{"_end_of_document":true}': ("corrupt", None),
    }
    parsed = parse_responses(
        responses(spark, *(make_response(n, text) for n, text in enumerate(expected)))
    )
    assert parsed.select("outcome", "profile.dob.age").collect() == list(
        expected.values()
    )


def test_path_inference_job_count_is_independent_of_nesting_depth(spark):
    def count_jobs(depth):
        text = '{"results":[' + '{"a":' * depth + "1" + "}" * depth + "]}"
        spark.sparkContext.setJobGroup(f"census-{depth}", "")
        assert (
            len(infer_profile_paths(responses(spark, make_response(0, text))).collect())
            == depth
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"census-{depth}")
        )

    assert count_jobs(200) == count_jobs(3) > 0


def test_message_fields_are_counted_by_name_and_type(spark, values):
    topic = messages(
        spark, *(make_message(offset, value) for offset, value in enumerate(values))
    )
    members = (
        member
        for value in values
        for member in (parse_json_object(value) or {}).items()
    )
    actual = {
        (row.field_name, row.json_type): row.messages
        for row in infer_message_fields(topic.union(topic)).collect()
    }
    assert actual == Counter(
        (name, get_json_type_name(value)) for name, value in members
    )


def test_profile_paths_are_counted_at_any_depth(spark, bodies):
    def iter_paths(members, prefix=""):
        for name, value in members.items():
            yield prefix + name, get_json_type_name(value)
            if isinstance(value, dict):
                yield from iter_paths(value, f"{prefix}{name}.")

    documents = [
        *bodies,
        '{"results": [{"a.b": 1, "a": {"b": 2, "c": {"d": {"e": {"f": [{"g": 1}]}}}}]}',
    ]
    expected = Counter()
    for text in documents:
        match parse_json_object(text):
            case {"results": [dict(first_profile), *_]}:
                expected.update(set(iter_paths(first_profile)))
    path_counts = infer_profile_paths(
        responses(spark, *(make_response(n, text) for n, text in enumerate(documents)))
    )
    assert {
        (row.json_path, row.json_type): row.responses for row in path_counts.collect()
    } == expected


def test_encode_decode_round_trip(spark):
    strings = [
        None,
        "",
        " ",
        '"',
        "\\",
        "\n\r\t\x00\x1f",
        "\u2028😀é",
        '{"city": 1.50}',
        "1.50",
        "null",
    ]
    records = [
        dict.fromkeys(PROFILE_FIELDS, text)
        | {"age": -1, "years_since_registration": None}
        for text in strings
    ]
    profiles = make_df(spark, records, MESSAGE_SCHEMA)
    assert bag(
        decode_messages(profiles.select(encode_message().alias("msg_value"))),
        *PROFILE_FIELDS,
    ) == bag(profiles)


def test_long_strings_are_not_truncated(spark):
    city = 'a: 1.5, \\"é' * 50_000
    topic = messages(
        spark, make_message(0, record(city=city, postcode=1.5))
    ).repartition(1)
    raw_responses = responses(
        spark, make_response(0, profile(city=city, postcode=1.5))
    ).repartition(1)
    assert decode_messages(topic).first().city == city
    assert parse_responses(raw_responses).first().profile.location.city == city
    assert (
        infer_message_fields(topic)
        .filter(col("json_type") == "decimal")
        .first()
        .field_name
        == "postcode"
    )
