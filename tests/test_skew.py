"""Tests that skew-aware operators match their standard equivalents and spread hot keys across tasks."""

import bisect

import pytest
from pyspark.sql.functions import expr

from starloom.operators import skew
from starloom.operators.keyed import first_per_key, last_per_key, upsert
from starloom.operators.ranges import compute_range_bounds, range_index
from tests.feed import bag

NUM_ROWS = 9000


@pytest.fixture
def events(cluster_like):
    """Return skewed events: a third share one key, a third have a null key, and half share one time value."""
    return cluster_like.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "IF(id % 2 = 0, 5, pmod(hash(id), 1000) - 500) AS time",
        "IF(id % 7 < 3, NULL, pmod(hash(id, 1), 10000)) AS value",
    )


def max_partition_fraction(df):
    return max(bag(df, "spark_partition_id()", "hash(*) IS NULL").values()) / NUM_ROWS


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_spreads_hot_and_null_keys(
    cluster_like, events, how
):
    lookup_df = cluster_like.range(400).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    joined_df = skew.salted_join(events, lookup_df, ["key"], how)
    assert bag(joined_df) == bag(events.join(lookup_df, "key", how))
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < max_partition_fraction(events.join(lookup_df, "key", how))
    )


def test_small_table_is_prefiltered_only_when_batch_is_broadcastable(
    cluster_like, monkeypatch
):
    table_df = cluster_like.range(1000)
    batch_df = cluster_like.range(10)
    assert skew.prefilter_by_keys(table_df, batch_df, ["id"]).count() == 10
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 9)
    assert skew.prefilter_by_keys(table_df, batch_df, ["id"]) is table_df


@pytest.mark.parametrize("key", [["id"], ["name", "id"]])
def test_large_batch_prefilter_uses_bloom_filter_without_false_negatives(
    cluster_like, key
):
    table_df = cluster_like.range(1_200_000).selectExpr(
        "id", "IF(id % 5 = 0, NULL, string(id)) AS name"
    )
    filtered_df = skew.prefilter_by_keys(table_df, table_df.filter("id % 2 = 0"), key)
    assert filtered_df.columns == table_df.columns
    assert "bit_or" in filtered_df._jdf.queryExecution().executedPlan().toString()
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 600_000 and false_positives < 6000


def test_deduplication_and_upsert_keep_one_whole_row_per_key_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "x"), (None, 3, "y")],
        "key string, n int, value string",
    )
    updates_df = spark.createDataFrame([(None, 0, None), ("b", 0, "z")], df.schema)
    deduplicated_df = first_per_key(df, ["key"], ["n"])
    assert set(bag(deduplicated_df)) == {("a", 1, None), (None, 3, "y")}
    assert set(bag(last_per_key(df, ["key"], ["n"]))) == {("a", 2, "x"), (None, 3, "y")}
    assert set(bag(upsert(deduplicated_df, updates_df, ["key"]))) == {
        ("a", 1, None),
        (None, 0, None),
        ("b", 0, "z"),
    }


@pytest.mark.parametrize("ranges", [1, 2, 5, 8, 100])
def test_range_index_counts_bounds_at_or_before_position(spark, ranges):
    bounds = compute_range_bounds([[n // 4, n % 4] for n in range(0, 60, 2)], ranges)
    indexed_df = spark.range(64).select(
        "id", range_index(expr("array(id div 4, id % 4)"), bounds)
    )
    assert len(bounds) == min(ranges, 30) - 1
    assert dict(indexed_df.collect()) == {
        n: bisect.bisect_right(bounds, [n // 4, n % 4]) for n in range(64)
    }


def test_salt_bucket_count_grows_with_table_size(spark):
    assert (
        skew.salt_bucket_count(spark, 10**6)
        < skew.salt_bucket_count(spark, 10**10)
        < skew.salt_bucket_count(spark, 10**11)
    )
