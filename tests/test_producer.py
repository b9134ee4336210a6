"""Tests that the producer publishes each valid response exactly once across restarts and crashes."""

from collections import Counter

import pytest

from starloom.model import PROFILE_FIELDS, RESPONSE_SCHEMA, USER
from starloom.plans.loading.queries import stream_bounded_run
from starloom.sources.topics import FolderTopic
from starloom.sources.warehouse import ParquetWarehouse
from starloom.streaming.end_to_end import run_feed
from starloom.streaming.producer import reject_log, start_producer
from tests.feed import LandingZone, bag, delete_last_commit, profile, make_response
from tests.sql import fetch_sql_rows


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "responses", RESPONSE_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_restarts_do_not_lose_or_duplicate_records(spark, tmp_path, landing, topic):
    def run_producer():
        query = start_producer(
            landing.stream(max_files=1),
            topic,
            f"{tmp_path}/rejects",
            f"{tmp_path}/progress",
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    landing.land(make_response(1, profile(1)), make_response(2, "<html>"))
    landing.land(make_response(3, profile(1)), make_response(4, profile(age=-1)))
    assert run_producer() == 2
    delete_last_commit(tmp_path / "progress")
    landing.land(make_response(5, profile(5)))
    run_producer()
    assert run_producer() == 0

    json_keys_expr = "array_join(json_object_keys(string(msg_value)), ',')"
    assert bag(topic.read(), "source_id") == {1: 1, 3: 1, 5: 1}
    assert bag(topic.read(), "topic", "msg_key", json_keys_expr) == {
        ("users_created", None, ",".join(PROFILE_FIELDS)): 3
    }
    assert bag(
        reject_log(spark, f"{tmp_path}/rejects").read(),
        "response_id",
        "reject_reason",
        "body > ''",
    ) == {
        (2, "malformed_response", True): 1,
        (4, "invalid_age", True): 1,
    }


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data"])
def test_bounded_runs_publish_each_valid_response_once(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    published_df = stream_bounded_run(spark, data)
    expected = fetch_sql_rows(
        data, "SELECT response_id, user_id, email, nationality FROM valid_records"
    )
    assert bag(published_df.drop("run_number")) == Counter(expected)
    assert set(bag(published_df, "run_number")) == {1, 2, 3}


def test_timed_out_feed_completes_on_next_run(spark, tmp_path, landing, topic):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    landing.land(
        make_response(2, profile(1, gender="later")),
        make_response(1, profile(1, gender="first")),
    )
    run_feed(
        landing.stream(),
        topic,
        warehouse,
        str(tmp_path / "state"),
        interval="1 second",
        max_seconds=2,
    )
    assert not spark.streams.active
    landing.land(
        make_response(3, profile(1, gender="last")), make_response(4, profile(2))
    )
    run_feed(landing.stream(), topic, warehouse, str(tmp_path / "state"))
    assert bag(warehouse.read(USER), "user_id", "gender") == {
        ("u1", "first"): 1,
        ("u2", "female"): 1,
    }
