"""Tests that sketch estimates stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from starloom.jobs.summaries import DailyUserSketches, KeyBloomFilters
from starloom.model import TABLES
from starloom.plans.analytics.queries import approx_age_quantiles
from starloom.plans.topic.queries import approx_distinct_users, approx_hot_keys
from starloom.plans.upkeep.queries import stored_key_prefilter
from starloom.sources.dataset import Dataset
from tests.feed import bag, make_message, messages, record
from tests.sql import fetch_sql_rows


@pytest.fixture(params=["larger_sample_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_daily_and_weekly_user_estimates_are_within_five_percent(spark, data):
    user_days = set(
        fetch_sql_rows(data, "SELECT msg_timestamp::DATE, user_id FROM user_messages")
    )
    estimates = approx_distinct_users(spark, data).collect()
    assert sorted(row.msg_day for row in estimates) == sorted(
        {day for day, _ in user_days}
    )
    for row in estimates:
        for days, estimate in ((1, row.day_users), (7, row.week_users)):
            exact = len(
                {
                    user
                    for day, user in user_days
                    if timedelta(0) <= row.msg_day - day < timedelta(days)
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_merge_batches_without_double_counting(spark, tmp_path):
    sketches = DailyUserSketches(spark, str(tmp_path))
    sketches.add(
        messages(spark, make_message(0, record(1)), make_message(1, record(user_id="")))
    )
    sketches.add(
        messages(
            spark,
            make_message(0, record(1)),
            make_message(2, record(2)),
            make_message(3, record(1), seconds=7200),
        )
    )
    assert bag(sketches.estimates(), "day_users", "week_users") == {
        (3, 3): 1,
        (1, 3): 1,
    }


def test_hot_keys_are_detected_within_error_bounds(spark, data):
    hot_keys = approx_hot_keys(spark, data).collect()
    for table in TABLES:
        counts = Counter(
            value
            for (value,) in fetch_sql_rows(
                data, f"SELECT {table.key} FROM decoded_deliveries"
            )
        )
        del counts[None]
        total, reported = counts.total(), {
            row.key_value: row for row in hot_keys if row.key_name == table.key
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.005 * total == 0.005 * row.total_rows
            assert row.estimated_rows == pytest.approx(counts[value], abs=0.005 * total)


def test_age_quantiles_are_observed_values_within_rank_error(spark, data):
    ages = defaultdict(list)
    for country, days in fetch_sql_rows(
        data, "SELECT country, DATE '2025-01-01' - dob FROM stored_profiles"
    ):
        if country is not None and days is not None and days >= 0:
            bisect.insort(ages[country], days)
    quantile_rows = approx_age_quantiles(spark, data).collect()
    assert {row.country: row.users for row in quantile_rows} == {
        country: len(days) for country, days in ages.items()
    }
    for row in quantile_rows:
        for quantile, estimate in (
            (0.1, row.p10_days),
            (0.5, row.p50_days),
            (0.9, row.p90_days),
        ):
            ranks = [
                rank
                for rank, days in enumerate(ages[row.country], start=1)
                if days == estimate
            ]
            assert (
                min(abs(rank - quantile * row.users) for rank in ranks)
                <= 0.01 * row.users + 1
            )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data):
    stored_keys = set(
        fetch_sql_rows(data, "SELECT table_name, row_key FROM stored_rows")
    )
    incoming_keys = set(
        fetch_sql_rows(
            data, "SELECT table_name, row_key FROM star_rows WHERE row_key IS NOT NULL"
        )
    )
    results = stored_key_prefilter(spark, data).collect()
    assert sorted(row[:2] for row in results) == sorted(incoming_keys)
    assert all(row.maybe_stored for row in results if row[:2] in stored_keys)
    for table in TABLES:
        new_key_flags = [
            row.maybe_stored
            for row in results
            if row.table_name == table.name and row[:2] not in stored_keys
        ]
        assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 5


def test_saved_bloom_filter_uses_at_most_four_bytes_per_key(spark, data, tmp_path):
    warehouse = Dataset(spark, data)
    KeyBloomFilters(spark, str(tmp_path)).rebuild(warehouse)
    for table in TABLES:
        size = sum(
            path.stat().st_size
            for path in (tmp_path / table.name).rglob("*")
            if path.is_file()
        )
        assert size <= 4 * warehouse.read(table).count() + 4096
