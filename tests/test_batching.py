"""Test that micro-batches are bounded in size, always make progress, and do not affect results."""

import random

import pytest
from pyspark.sql import functions as F
from starloom.plans.catalog import equivalent_sql
from starloom.plans.loading.queries import stream_end_to_end
from starloom.sources.dataset import Dataset
from starloom.sources.tables import BATCH_BYTES_SETTING, max_batch_bytes
from starloom.streaming.batches import await_streams, start_batches
from tests.feed import bag, messages, record
from tests.sql import assert_tables_equal, run_sql


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 250_000)
    return session


def test_batch_size_limit_scales_with_history_unless_configured(spark, small_batches):
    assert (
        max_batch_bytes(spark)
        == max_batch_bytes(spark, 10**6)
        < max_batch_bytes(spark, 10**14)
        < 10**13
    )
    assert max_batch_bytes(small_batches, 10**14) == 250_000


def test_saved_topic_over_size_limit_is_batched_in_timestamp_order(
    small_batches, sample_data, tmp_path
):
    timestamps = []

    def record_time_range(batch):
        timestamps.extend(
            batch.rows.selectExpr("min(msg_timestamp)", "max(msg_timestamp)").first()
        )

    await_streams(
        start_batches(
            Dataset(small_batches, sample_data).message_stream(),
            record_time_range,
            str(tmp_path),
        )
    )
    assert len(timestamps) > 4 and timestamps == sorted(timestamps)


def test_large_saved_topic_is_range_partitioned_into_files_much_smaller_than_a_batch(
    spark, tmp_path
):
    session = spark.newSession()
    num_messages = 40_000
    ranges_by_batch = []
    session.conf.set(BATCH_BYTES_SETTING, 32 * 1024 * 1024)
    # Each synthetic payload is 1 KiB of hash digests.
    session.range(num_messages, numPartitions=4).selectExpr(
        "0L AS msg_partition",
        "id AS msg_offset",
        f"timestamp_seconds(id * 7919 % {num_messages}) AS msg_timestamp",
        "binary(array_join(transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)), '')) AS msg_value",
    ).write.parquet(f"{tmp_path}/topic_messages.parquet", compression="none")

    def record_file_ranges(batch):
        timestamps_df = batch.rows.selectExpr(
            "input_file_name() AS file", "unix_seconds(msg_timestamp) AS time"
        )
        ranges_df = (
            timestamps_df.groupBy("file")
            .agg(F.min("time"), F.max("time") + 1)
            .drop("file")
        )
        ranges_by_batch.append(sorted(ranges_df.collect()))

    await_streams(
        start_batches(
            Dataset(session, str(tmp_path)).message_stream(),
            record_file_ranges,
            f"{tmp_path}/progress",
        )
    )
    ranges = [
        time_range for batch_ranges in ranges_by_batch for time_range in batch_ranges
    ]
    assert [
        timestamp for start, end in ranges for timestamp in range(start, end)
    ] == list(range(num_messages))
    assert max(end - start for start, end in ranges) < 0.3 * num_messages


@pytest.mark.parametrize("query", [stream_end_to_end])
def test_batch_size_limit_does_not_affect_results(small_batches, sample_data, query):
    assert_tables_equal(
        query(small_batches, sample_data).toArrow(),
        run_sql(sample_data, equivalent_sql(query)),
    )
