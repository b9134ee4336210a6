"""Tests that streaming monitors produce correct tables regardless of input batching and crashes.

The last checkpoint commit is deleted after each run, so the next run must replay that batch without double counting.
"""

import itertools
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from starloom.model import ARRIVAL_COLUMNS, RESPONSE_SCHEMA, TOPIC_SCHEMA
from starloom.plans.catalog import equivalent_sql
from starloom.plans.monitoring import queries
from starloom.sources import tables
from starloom.streaming.deliveries import read_deliveries, start_delivery_matching
from starloom.streaming.reject_rate import reject_rate_table, start_reject_rate
from starloom.streaming.sessions import read_sessions, start_activity_sessions
from starloom.streaming.signups import signup_table, start_signup_windows
from tests.feed import (
    LandingZone,
    bag,
    delete_last_commit,
    make_message,
    record,
    make_response,
    write_dataset,
)
from tests.odd_feed import generate_edge_case_tables
from tests.sql import assert_tables_equal, run_sql

TABLES = generate_edge_case_tables(seed=2)
SECONDS_PER_DAY = 24 * 3600
ZERO_DURATION = timedelta(0)


def split_round_robin(rows):
    return [rows[start::3] for start in range(3)]


def split_with_redelivery(rows):
    """Split rows into three batches in arrival order, redelivering each batch's last message in the next."""
    ordered = sorted(rows, key=itemgetter(*ARRIVAL_COLUMNS))
    boundaries = [len(ordered) * i // 3 for i in range(4)]
    return [
        ordered[max(0, start - 1) : end]
        for start, end in itertools.pairwise(boundaries)
    ]


class MonitorHarness:
    """Manages the input, output and checkpoint directories of a monitor under test."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.topic = LandingZone(spark, folder / "topic", TOPIC_SCHEMA)
        self.responses = LandingZone(spark, folder / "responses", RESPONSE_SCHEMA)
        self.result = str(folder / "result")
        self.progress = str(folder / "progress")

    def run_crashing(self, start_query, messages=(), responses=()):
        for message_batch, response_batch in itertools.zip_longest(
            messages, responses, fillvalue=()
        ):
            self.topic.land(*message_batch)
            self.responses.land(*response_batch)
            start_query(self.result, self.progress).awaitTermination()
            delete_last_commit(self.folder / "progress")

    def assert_matches(self, df, query):
        expected = run_sql(write_dataset(self.folder, **TABLES), equivalent_sql(query))
        assert_tables_equal(df.select(expected.column_names).toArrow(), expected)


@pytest.fixture
def monitor(spark, tmp_path, monkeypatch):
    """Return a harness that treats log tables as large, so they are prefiltered by batch keys as at scale."""
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    return MonitorHarness(spark, tmp_path)


def test_signup_windows_with_out_of_order_input(spark, monitor):
    batches = split_round_robin(TABLES["topic_messages"])
    monitor.run_crashing(
        lambda *paths: start_signup_windows(monitor.topic.stream(), *paths), batches
    )
    monitor.assert_matches(
        signup_table(spark, monitor.result).read(), queries.stream_signup_windows
    )


def test_reject_rate_with_out_of_order_input(spark, monitor):
    batches = split_round_robin(TABLES["api_responses"])
    monitor.run_crashing(
        lambda *paths: start_reject_rate(monitor.responses.stream(), *paths),
        responses=batches,
    )
    monitor.assert_matches(
        reject_rate_table(spark, monitor.result).read(), queries.stream_reject_rate
    )


def test_activity_sessions_with_out_of_order_input(spark, monitor):
    batches = split_round_robin(TABLES["topic_messages"])
    monitor.run_crashing(
        lambda *paths: start_activity_sessions(monitor.topic.stream(), *paths), batches
    )
    monitor.assert_matches(
        read_sessions(spark, monitor.result), queries.stream_activity_sessions
    )


def test_delivery_matching_with_late_rows_on_both_sides(spark, monitor):
    def start_query(*paths):
        return start_delivery_matching(
            monitor.responses.stream(), monitor.topic.stream(), *paths
        )

    monitor.run_crashing(
        start_query,
        split_round_robin(TABLES["topic_messages"]),
        split_round_robin(TABLES["api_responses"]),
    )
    monitor.assert_matches(
        read_deliveries(spark, monitor.result), queries.stream_delivery_latency
    )


def test_watermark_evicts_state_and_drops_late_rows(spark, monitor):
    for response_id, hours in enumerate([0, 10, 0]):
        monitor.responses.land(make_response(response_id, None, seconds=3600 * hours))
        query = start_reject_rate(
            monitor.responses.stream(),
            monitor.result,
            monitor.progress,
            max_lateness="1 hour",
        )
        query.awaitTermination()
    assert bag(reject_rate_table(spark, monitor.result).read(), "responses") == {1: 4}
    assert [
        state_op.numRowsTotal for state_op in query.lastProgress.stateOperators
    ] == [2]


def test_sessions_reject_table_from_another_checkpoint(monitor):
    batches = [[make_message(0, None)], [make_message(1, None)]]
    monitor.run_crashing(
        lambda *paths: start_activity_sessions(monitor.topic.stream(), *paths), batches
    )
    with pytest.raises(
        StreamingQueryException, match="not written under this checkpoint"
    ):
        start_activity_sessions(
            monitor.topic.stream(), monitor.result, f"{monitor.progress}-new"
        ).awaitTermination()
