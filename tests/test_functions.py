"""Edge-case tests for the column expressions."""

import math
from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import col

from starloom.functions import dates, geo, keys, text


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, df.select(function(col("value"))).toArrow().column(0).to_pylist())
    )


def test_producer_accepts_more_timestamp_formats_than_consumer(spark):
    base_time = datetime(2010, 12, 31, 23, 30, tzinfo=UTC)
    valid_for_both = {
        "2010-12-31T23:30:00.123Z": base_time + timedelta(milliseconds=123),
        "2010-12-31T23:30:00.1Z": base_time + timedelta(milliseconds=100),
        "0001-01-01T00:00:00.000Z": datetime(1, 1, 1, tzinfo=UTC),
        "1582-10-10T00:00:00.000Z": datetime(1582, 10, 10, tzinfo=UTC),
    }
    producer_only = {
        "2010-12-31T23:30:00.123456Z": base_time + timedelta(microseconds=123456),
        "2010-1-5T3:4:5.0Z": datetime(2010, 1, 5, 3, 4, 5, tzinfo=UTC),
    }
    invalid = [
        "2010-12-31T23:30:00Z",
        "2010-12-31T23:30:00.1234567Z",
        "2010-02-30T23:30:00.123Z",
        "2010-12-31T24:00:00.000Z",
        "2010-12-31T23:59:60.000Z",
        "2010-12-31T23:30:00.123+00:00",
        "2010-12-31T23:30:00.123Z\n",
        " 2010-12-31T23:30:00.123Z",
        "0000-01-01T00:00:00.000Z",
        "",
        None,
    ]
    all_null = dict.fromkeys([*valid_for_both, *producer_only, *invalid])
    assert (
        apply_column_function(spark, dates.producer_instant, all_null)
        == all_null | valid_for_both | producer_only
    )
    assert (
        apply_column_function(spark, dates.consumer_instant, all_null)
        == all_null | valid_for_both
    )


def test_stored_day_matches_date_part_of_timestamp_string(spark):
    expected = {
        "2011-01-01T00:00:00.000Z": date(2011, 1, 1),
        "1969-12-31T23:59:59.999Z": date(1969, 12, 31),
    }
    assert apply_column_function(spark, dates.stored_day, expected) == expected


def test_tenure_uses_calendar_years_and_age_uses_completed_years(spark):
    as_of = date(2025, 2, 28)
    tenure = {date(2024, 12, 31): 1, date(2030, 1, 1): -5, None: None}
    ages = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 3, 1): -1,
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda day: dates.calendar_years_since(day, as_of), tenure, "date"
        )
        == tenure
    )
    assert (
        apply_column_function(spark, lambda day: dates.age_on(day, as_of), ages, "date")
        == ages
    )


def test_parse_degrees_accepts_only_decimal_floats(spark):
    valid = {
        "1": 1,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1E2": 100,
        "1e999": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = dict.fromkeys(
        ["", ".", "1d", "1f", "0x1p3", "1,5", "1_0", "1e", "north", None]
    )
    assert (
        apply_column_function(spark, geo.parse_degrees, valid | invalid)
        == valid | invalid
    )


def test_in_range_includes_bounds_and_excludes_nan(spark):
    expected = {
        "90": True,
        "-90.0": True,
        "90.0001": False,
        "NaN": False,
        "-nan": False,
        "inf": False,
    }
    assert (
        apply_column_function(
            spark, lambda value: geo.in_range(geo.parse_degrees(value), 90), expected
        )
        == expected
    )


def test_surrogate_keys_are_deterministic_and_differ_for_similar_strings(spark):
    actual = apply_column_function(
        spark, keys.surrogate_key, ["abc", "abc ", "ABC", "", "é", "e\u0301", None]
    )
    assert actual["abc"] == "ba7816bf8f01cfea414140de5dae2223"
    assert actual[None] is None
    assert len(set(actual.values())) == len(actual)


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    pairs = [
        (None, None),
        (None, ""),
        ("", None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("null", None),
    ]
    fingerprints = spark.createDataFrame(pairs, "a string, b string").select(
        keys.fingerprint("a", "b")
    )
    assert fingerprints.distinct().count() == len(pairs)


def test_email_domain_is_extracted_after_last_at_sign(spark):
    domains = {
        "a@b@ Example.COM ": "example.com",
        "a@": None,
        "a@  ": None,
        "plain": None,
        None: None,
    }
    assert apply_column_function(spark, text.email_domain, domains) == domains


def test_format_mask_replaces_letters_and_digits(spark):
    masks = {"AB1 2cd": "AA9 9AA", "(0é)-12": "(9A)-99", "": ""}
    assert apply_column_function(spark, text.format_mask, masks) == masks
