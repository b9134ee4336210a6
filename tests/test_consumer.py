"""Test how topic consumers handle duplicate messages, crashes and restarts."""

import threading
import time

import pyarrow.parquet as pq
import pytest
from starloom.model import COMMIT_SCHEMA, TOPIC_SCHEMA
from starloom.sources.warehouse import ParquetWarehouse
from starloom.streaming.archive import (
    read_archive,
    received_log,
    start_archive,
    start_resumed_reader,
)
from tests.feed import (
    LandingZone,
    bag,
    make_commit,
    delete_last_commit,
    make_df,
    make_message,
    messages,
    record,
)


@pytest.fixture
def topic(spark, tmp_path):
    return LandingZone(spark, tmp_path / "topic", TOPIC_SCHEMA)


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


def test_archive_preserves_raw_bytes_and_duplicates_after_crash(spark, tmp_path, topic):
    def run_archive():
        start_archive(
            topic.stream(), f"{tmp_path}/archive", f"{tmp_path}/progress"
        ).awaitTermination()

    topic.land(
        make_message(0, b"\xff", seconds=3600), make_message(0, b"\xff", seconds=3600)
    )
    run_archive()
    delete_last_commit(tmp_path / "progress")
    topic.land(make_message(5, b"", seconds=3599), make_message(6, None))
    run_archive()
    assert bag(
        read_archive(spark, f"{tmp_path}/archive"), "string(msg_day)", "hex(msg_value)"
    ) == {
        ("2024-12-22", "FF"): 2,
        ("2024-12-21", ""): 1,
        ("2024-12-21", None): 1,
    }


def test_resumed_reader_starts_at_last_committed_offset_and_skips_redeliveries(
    spark, tmp_path, topic
):
    commits_df = make_df(
        spark, [make_commit(1, 0, 9), make_commit(2, 0, 4)], COMMIT_SCHEMA
    )
    for batch in (
        [make_message(3, None), make_message(5, None)],
        [make_message(5, None), make_message(0, None, partition=1)],
    ):
        topic.land(*batch)
        start_resumed_reader(
            topic.stream(), commits_df, f"{tmp_path}/received", f"{tmp_path}/progress"
        ).awaitTermination()
    received_df = received_log(spark, f"{tmp_path}/received").read()
    assert bag(received_df, "msg_partition", "msg_offset", "start_offset") == {
        (0, 5, 4): 1,
        (1, 0, None): 1,
    }

    # Older files can only be skipped if Parquet stores min/max statistics for the timestamp column.
    parquet_file = pq.ParquetFile(next((tmp_path / "received").rglob("*.parquet")))
    assert (
        parquet_file.schema.column(
            received_df.columns.index("msg_timestamp")
        ).physical_type
        == "INT64"
    )
