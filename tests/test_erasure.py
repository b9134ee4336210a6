"""Tests that erased users are excluded from loads and archives. Each CLI command runs with fresh objects."""

import shutil

import pytest

from starloom.cli import main
from starloom.jobs.scrubbing import scrub_messages
from starloom.model import RESPONSE_SCHEMA, TOPIC_SCHEMA
from tests.feed import (
    LandingZone,
    bag,
    body,
    make_message,
    messages,
    profile,
    record,
    make_response,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_scrub_matches_user_ids_in_malformed_payloads(spark, tmp_path):
    to_remove = [
        b'\xff\x00 "uuid"\r\n:\t"u1"',
        b'[{"user_id":"u2"},{"login_id":"\\u00751","password":"cut sho',
        '"uuid":"uuid":"é"'.encode(),
    ]
    to_keep = [
        None,
        b"",
        b'{"user_id":"u1',
        b'{"UUID":"u1","id":"u1","uuid":"U1"}',
        b'{"a":"\\"uuid\\":\\"u1\\""}',
    ]
    archive = messages(
        spark,
        *(
            make_message(n, value)
            for n, value in enumerate(to_remove + to_keep)
            for _ in range(2)
        ),
    )
    scrub_messages(
        archive,
        spark.sql("SELECT explode(array('u1', 'é')) AS user_id"),
        f"{tmp_path}/copy",
    )
    assert bag(spark.read.parquet(f"{tmp_path}/copy")) == bag(
        archive.filter(f"msg_offset >= {len(to_remove)}")
    )


def test_scrubbing_existing_archives_is_idempotent(spark, tmp_path, run):
    topic = LandingZone(spark, tmp_path / "topic", TOPIC_SCHEMA)
    topic.land(
        make_message(0, record(1)),
        make_message(1, record(2)),
        make_message(2, None, key=b"u1"),
    )
    landing = LandingZone(spark, tmp_path / "responses", RESPONSE_SCHEMA)
    landing.land(
        make_response(1, body(profile(2), profile(1))), make_response(2, profile(2))
    )
    run("archive --topic ~/topic --output ~/archive --state ~/state")
    run("scrub --responses ~/responses --archive ~/archive --output ~/once")
    run("scrub --responses ~/once/responses --archive ~/once/messages --output ~/twice")
    for output_dir in ("once", "twice"):
        assert bag(
            spark.read.parquet(f"{tmp_path}/{output_dir}/responses"), "response_id"
        ) == {2: 1}
        assert bag(
            spark.read.parquet(f"{tmp_path}/{output_dir}/messages/msg_day=2024-12-21"),
            "msg_offset",
        ) == {1: 1, 2: 1}
