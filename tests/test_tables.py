"""Tests for folders and Parquet tables: write atomicity, idempotency and scratch directory location."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.model import ARRIVAL_COLUMNS
from starloom.sources import folders
from starloom.sources.folders import Folder, OwnFolder, Scratch
from starloom.sources.replay import Replay
from starloom.sources.tables import BatchLog, KeyedLog, VersionedTable
from starloom.streaming.batches import start_batches
from tests.feed import bag, make_message, messages

SCHEMA = {"id": "bigint"}


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 70, raise_error('made to fail'), id) AS id"
    )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        log.append(create_failing_df(spark), "first")
    assert log.read().isEmpty()
    for batch_name in ("first", "first", "second"):
        log.append(spark.range(3), batch_name)
    assert bag(log.read(), "id") == {0: 2, 1: 2, 2: 2}


def test_publish_to_bare_folder_name_stages_in_sibling_directory(
    spark, tmp_path, monkeypatch
):
    working_dir = Folder(spark, tmp_path)
    staging_paths = []
    monkeypatch.setattr(
        OwnFolder,
        "rename",
        lambda source, target: staging_paths.append(source.qualified_path()),
    )
    original_dir = working_dir._files.getWorkingDirectory()
    working_dir._files.setWorkingDirectory(working_dir._location)
    try:
        Folder(spark, "bare").publish(spark.range(1))
    finally:
        working_dir._files.setWorkingDirectory(original_dir)
    assert [path.rpartition("/")[0] for path in staging_paths] == [
        working_dir.qualified_path()
    ]


def test_keyed_log_skips_existing_keys(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path / "log"), SCHEMA)
    log.append(spark.range(2), ["id"])
    log.append(spark.range(1, 3), ["id"])
    assert bag(log.read(), "id") == {0: 1, 1: 1, 2: 1}


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert bag(table.read(), "id") == {10: 1, 11: 1}
    assert len(list(tmp_path.iterdir())) == 1


def test_version_from_earlier_run_is_reported_as_superseded_and_retained(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(spark.range(2))
    reopened_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    reopened_table.replace(spark.range(5))
    [superseded_path] = reopened_table.superseded()
    assert (
        spark.read.parquet(superseded_path).count(),
        reopened_table.read().count(),
    ) == (2, 5)


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch.exists()


def test_scratch_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(folders, "_configured_root", lambda session: None)
    monkeypatch.setattr(folders, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(spark)


@pytest.mark.parametrize(("max_files", "size"), [(None, 10), (1, 5)])
def test_replay_delivers_all_rows_in_order_when_timestamps_tie(
    spark, tmp_path, max_files, size
):
    replay = Replay(
        messages(
            spark, *(make_message(n, None, seconds=0) for n in reversed(range(30)))
        ),
        ARRIVAL_COLUMNS,
        files=6,
    )
    batches = []
    for _ in range(4):
        replay.land_next()
        stream_df = replay.stream(max_files)
        start_batches(
            stream_df, lambda batch: batches.append(batch.rows.collect()), str(tmp_path)
        ).awaitTermination()
    offsets = [sorted(row.msg_offset for row in rows) for rows in batches]
    assert offsets == [list(range(start, start + size)) for start in range(0, 30, size)]
