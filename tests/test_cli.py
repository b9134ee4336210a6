"""Test the CLI by invoking commands as a scheduler would."""

import json

import pytest

from starloom.cli import main
from starloom.model import (
    DATE_OF_BIRTH,
    MESSAGE_ID_COLUMNS,
    RESPONSE_SCHEMA,
    TOPIC_SCHEMA,
    USER,
)
from starloom.operators.messages import decode_messages
from starloom.plans.catalog import all_queries
from starloom.plans.loading.queries import resume_from_offsets
from starloom.sources.topics import FolderTopic
from starloom.sources.warehouse import ParquetWarehouse
from starloom.streaming.archive import received_log
from starloom.streaming.producer import reject_log
from tests.feed import (
    LandingZone,
    bag,
    body,
    make_message,
    profile,
    record,
    make_response,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `~` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


@pytest.fixture
def landing(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "responses", RESPONSE_SCHEMA)
    landing.land(
        make_response(1, profile(1)),
        make_response(2, profile(2)),
        make_response(3, None),
    )
    return landing


def test_commands_load_and_maintain_warehouse(spark, tmp_path, run, landing, capsys):
    backlog = LandingZone(spark, tmp_path / "backlog", TOPIC_SCHEMA)
    backlog.land(
        make_message(0, record(1)),
        make_message(1, None, key=b"u1"),
        make_message(2, record(3)),
    )
    run(
        "feed --responses ~/responses --topic ~/topic --warehouse ~/star --state ~/state"
    )
    run("merge --topic ~/backlog --warehouse ~/star --state ~/state")
    run("repair --topic ~/backlog --warehouse ~/star")
    run("replay --warehouse ~/star --state ~/state")
    run("compact --warehouse ~/star")
    with pytest.raises(SystemExit, match="incomplete until you delete"):
        run("erase --topic ~/backlog --warehouse ~/star")
    run("merge --topic ~/backlog --warehouse ~/star --state ~/state")
    run("refresh --warehouse ~/star --as-of 2030-05-17")
    run("republish --warehouse ~/star --topic ~/seed")

    warehouse = ParquetWarehouse(spark, f"{tmp_path}/star")
    assert bag(warehouse.read(USER), "user_id") == {"u2": 1, "u3": 1}
    assert bag(warehouse.read(DATE_OF_BIRTH), "age") == {40: 2}
    assert FolderTopic(spark, f"{tmp_path}/seed").read().count() == 2
    assert f"yours to delete: file:{tmp_path}/star/user/" in capsys.readouterr().out


def test_raw_bodies_are_produced_once(spark, tmp_path, run):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/1.json").write_text(
        json.dumps({"results": [profile(1)]}, indent=2)
    )
    (tmp_path / "raw/2.json").write_bytes(b"<html>\r\n</html>\n")
    for name in ("3", "4"):
        (tmp_path / f"raw/{name}.jsonl").write_text(
            f"{body(profile(3))}\n\ncut {{\n", encoding="utf-8"
        )
        run("produce --responses ~/raw --raw --topic ~/topic --state ~/state")
    assert bag(
        decode_messages(FolderTopic(spark, f"{tmp_path}/topic").read()), "user_id"
    ) == {"u1": 1, "u3": 2}
    assert bag(reject_log(spark, f"{tmp_path}/state/rejects").read(), "body") == {
        "<html>\r\n</html>\n": 1,
        "cut {": 2,
    }


def test_custom_rules_apply_to_all_validating_commands(
    spark, tmp_path, run, landing, capsys
):
    (tmp_path / "rules.json").write_text(
        json.dumps({"invalid_age": None, "unwanted": "user_id = 'u1'"})
    )
    landing.land(make_response(4, profile(4, age=-1)))
    run(
        "feed --responses ~/responses --topic ~/topic --warehouse ~/fed --state ~/state --rules ~/rules.json"
    )
    run(
        "backfill --responses ~/responses --warehouse ~/filled --state ~/state --rules ~/rules.json"
    )
    run("backfill --responses ~/responses --warehouse ~/revised --state ~/state")
    run(
        "add-columns --responses ~/responses --warehouse ~/revised --columns house=location.street.number"
    )
    run("revalidate --warehouse ~/revised --state ~/state --rules ~/rules.json")
    for name in ("fed", "filled"):
        assert bag(
            ParquetWarehouse(spark, f"{tmp_path}/{name}").read(USER), "user_id"
        ) == {"u2": 1, "u4": 1}
    assert bag(
        ParquetWarehouse(spark, f"{tmp_path}/revised").read(USER), "user_id", "house"
    ) == {("u2", "2"): 1}
    run("ledger --state ~/state")
    assert "|topic|unwanted|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_resumes_consumer_from_committed_offsets(spark, tmp_path, run, odd_data):
    input_args = f"--topic {odd_data}/topic_messages.parquet --commits {odd_data}/offset_commits.parquet"
    run(f"resume {input_args} --output ~/received --state ~/state")
    received_df = received_log(spark, f"{tmp_path}/received").read()
    assert bag(received_df, *MESSAGE_ID_COLUMNS) == bag(
        resume_from_offsets(spark, odd_data), *MESSAGE_ID_COLUMNS
    )


def test_queries_are_listed_and_run_by_name(spark, tmp_path, run, odd_data, capsys):
    run("queries")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    run(f"query consumer_lag --data {odd_data} --output ~/lag")
    assert "unread_messages" in spark.read.parquet(f"{tmp_path}/lag").columns


def test_file_rewrite_jobs_reject_jdbc_warehouse(run):
    with pytest.raises(SystemExit, match="must be a folder"):
        run("compact --warehouse jdbc:mysql://db.example/star")
