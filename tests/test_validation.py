"""Tests for profile flattening, data quality rules and table constraints."""

from datetime import date

from starloom.jobs.triage import triage_responses, triage_table
from starloom.model import PROFILE_FIELDS, REQUIRED_FIELDS, SURROGATE_KEYS
from starloom.operators.star import (
    split_records,
    decode_star_records,
    find_constraint_violations,
)
from starloom.operators.validation import validate_responses
from tests.feed import (
    ABSENT,
    bag,
    body,
    make_message,
    messages,
    profile,
    record,
    make_response,
    responses,
)

AS_OF = date(2025, 1, 1)


def collect_validation_results(spark, *payloads):
    responses_df = responses(
        spark,
        *(make_response(index, payload) for index, payload in enumerate(payloads))
    )
    return validate_responses(responses_df, AS_OF).orderBy("response_id").collect()


def test_valid_profile_flattens_to_expected_record(spark):
    [row] = collect_validation_results(spark, body(profile(7), profile(8)))
    assert {name: row[name] for name in REQUIRED_FIELDS} == {
        name: record(7)[name] for name in REQUIRED_FIELDS
    }
    assert all(row[key] for key in SURROGATE_KEYS)


def test_reject_reason_is_first_failed_rule(spark):
    cases = [
        (profile(), None),
        (profile(age=0, coordinates_latitude="90", coordinates_longitude=-180), None),
        (profile(age=200, email="@", state="", dob="unreadable", cell="9" * 21), None),
        (None, "malformed_response"),
        ("<html>", "malformed_response"),
        (body(), "malformed_response"),
        (body(None, profile()), "malformed_response"),
        (body(profile(), profile(age="34")), "malformed_response"),
        (profile(registered_date=None, city=None), "bad_registered_date"),
        (profile(registered_date="31/12/2010"), "bad_registered_date"),
        (profile(city=ABSENT, age=-1), "missing_fields"),
        (profile(age=-1, email="nobody"), "invalid_age"),
        (
            profile(coordinates_latitude="north", coordinates_longitude="181"),
            "unparseable_coordinates",
        ),
        (
            profile(coordinates_latitude="91", coordinates_longitude="east"),
            "invalid_coordinates",
        ),
        (profile(coordinates_longitude="NaN", email="nobody"), "invalid_coordinates"),
        (profile(email="a＠b"), "invalid_email"),
    ]
    payloads, expected_reasons = zip(*cases)
    assert (
        tuple(row.reject_reason for row in collect_validation_results(spark, *payloads))
        == expected_reasons
    )


def test_missing_fields_are_listed_in_column_order(spark):
    rows = collect_validation_results(
        spark,
        profile(cell=None, user_id=None, name=ABSENT),
        profile(registered_date=None, city=None),
    )
    assert [row.missing_fields for row in rows] == [
        "user_id,login_id,street,cell",
        None,
    ]


def test_surrogate_keys_depend_only_on_raw_source_fields(spark):
    profiles = (
        profile(1),
        profile(1, city="Elsewhere"),
        profile(1, dob="1990-05-17T09:00:00.000Z", postcode=None),
    )
    baseline, city_changed, key_fields_changed = collect_validation_results(
        spark, *profiles
    )
    assert city_changed.location_id == baseline.location_id
    assert (key_fields_changed.location_id, key_fields_changed.contact_id) == (
        None,
        baseline.contact_id,
    )
    assert key_fields_changed.dob_id != baseline.dob_id


def test_triage_stores_valid_records_and_rejected_response_bodies(spark, tmp_path):
    triage_responses(
        responses(spark, make_response(1, profile(1)), make_response(2, "<html>")),
        str(tmp_path),
        AS_OF,
    )
    triage_df = triage_table(spark, str(tmp_path)).read()
    assert bag(triage_df, "status", "body") == {
        ("accepted", None): 1,
        ("rejected", "<html>"): 1,
    }
    assert (
        None
        not in triage_df.filter("status = 'accepted'").select(*PROFILE_FIELDS).first()
    )


def test_constraints_are_checked_independently_per_table(spark):
    payload = record(
        location_id=None,
        phone="😀" * 20,
        cell="9" * 20 + " ",
        registered_id="",
        dob="unreadable",
    )
    records_df = decode_star_records(messages(spark, make_message(0, payload)))
    assert bag(
        split_records(records_df).filter("verdict <> 'storable'"),
        "table_name",
        "verdict",
    ) == {
        ("location", "null_key"): 1,
        ("contact", "value_too_long"): 1,
    }
    assert bag(
        find_constraint_violations(records_df),
        "column_name",
        "actual_length",
        "max_length",
    ) == {
        ("location_id", None, None): 1,
        ("cell", 21, 20): 1,
    }
