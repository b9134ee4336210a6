"""Queries that run the producer, consumer and batch loads to completion and read back their output."""

import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.jobs.exports import republish
from starloom.model import (
    CONTACT,
    DATE_OF_BIRTH,
    DIMENSIONS,
    LOCATION,
    LOGIN,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ID_SCHEMA,
    PROFILE_FIELDS,
    REGISTER,
    TABLES,
    USER,
    Table,
)
from starloom.operators.messages import decode_messages
from starloom.operators.star import ROW_ID, denormalize_profiles, stack_tables
from starloom.operators.validation import profile_rules
from starloom.reports.integrity import describe_tables
from starloom.runtime import map_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.folders import stage, new_work_dir
from starloom.sources.replay import replay_in_chunks
from starloom.sources.responses import stream_responses
from starloom.sources.topics import FolderTopic
from starloom.sources.warehouse import ParquetWarehouse
from starloom.streaming.archive import (
    read_archive,
    received_log,
    start_archive,
    start_resumed_reader,
)
from starloom.streaming.end_to_end import run_feed
from starloom.streaming.ledger import BatchMetricsLog
from starloom.streaming.producer import reject_log, start_producer


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses through the producer and decode the published messages."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    responses = dataset.response_stream(in_order=False)
    start_producer(
        responses, topic, f"{work_dir}/rejects", f"{work_dir}/progress", dataset.as_of
    ).awaitTermination()
    return decode_messages(topic.read()).selectExpr(*PROFILE_FIELDS)


def stream_bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer in bounded micro-batches after each of three input chunks, then once more with no new data.

    Each micro-batch reads up to one file per core, with files sized so that a batch holds at most a quarter of
    all responses. Each message is returned with the number of the run that published it.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark)
    max_files = spark.sparkContext.defaultParallelism
    replay = dataset.response_replay(files=4 * max_files)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    run_starts_ms = []
    for _ in range(replay.instalments + 1):
        replay.land_next()
        run_starts_ms.append(time.time_ns() // 1_000_000)
        responses = replay.stream(max_files)
        start_producer(
            responses,
            topic,
            f"{work_dir}/rejects",
            f"{work_dir}/progress",
            dataset.as_of,
        ).awaitTermination()
    run_number_sql = " + ".join(
        f"int(unix_millis(msg_timestamp) >= {start_ms})" for start_ms in run_starts_ms
    )
    fields = ("user_id", "email", "nationality")
    published = decode_messages(topic.read(), fields)
    return published.selectExpr(
        "source_id AS response_id", *fields, f"{run_number_sql} AS run_number"
    )


def reject_reprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, then reprocess its rejected responses with the coordinate rules disabled.

    Returns each rejected response with its original reason and either the remaining reason or the published user ID.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    rejects_path = f"{work_dir}/rejects"
    remaining_path = f"{work_dir}/remaining"
    responses = dataset.response_stream(in_order=False)
    start_producer(
        responses, topic, rejects_path, f"{work_dir}/progress", dataset.as_of
    ).awaitTermination()
    relaxed_rules = [
        rule for rule in profile_rules() if not rule.reason.endswith("_coordinates")
    ]
    retry_stream = stream_responses(spark, rejects_path)
    start_producer(
        retry_stream,
        topic,
        remaining_path,
        f"{work_dir}/retry",
        dataset.as_of,
        rules=relaxed_rules,
    ).awaitTermination()

    initial_rejects = (
        reject_log(spark, rejects_path)
        .read()
        .selectExpr("response_id", "reject_reason AS first_reason")
    )
    remaining_rejects = (
        reject_log(spark, remaining_path)
        .read()
        .selectExpr("response_id", "reject_reason AS remaining_reason")
    )
    published = decode_messages(topic.read(), ["user_id"]).selectExpr(
        "source_id AS response_id", "user_id"
    )
    outcomes = initial_rejects.join(remaining_rejects, "response_id", "left").join(
        published, "response_id", "left"
    )
    return outcomes.withColumnRenamed("user_id", "published_user_id")


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses through a topic into an empty warehouse and return the denormalized profiles."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark)
    warehouse = ParquetWarehouse(spark, f"{work_dir}/warehouse")
    run_feed(
        dataset.response_stream(),
        FolderTopic(spark, f"{work_dir}/topic"),
        warehouse,
        f"{work_dir}/state",
        dataset.as_of,
    )
    dimension_keys = [table.key for table in DIMENSIONS]
    return denormalize_profiles(warehouse).selectExpr(
        *(name for name in PROFILE_FIELDS if name not in dimension_keys)
    )


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a warehouse, rerun table creation, and return column metadata from the catalog."""
    warehouse = ParquetWarehouse(spark, new_work_dir(spark))
    warehouse.copy_from(Dataset(spark, data_dir))
    warehouse.create()
    return describe_tables(warehouse)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's raw messages in two runs and return the archive."""
    replay = Dataset(spark, data_dir).message_replay(instalments=2)
    work_dir = new_work_dir(spark)
    replay_in_chunks(
        lambda: start_archive(
            replay.stream(), f"{work_dir}/archive", f"{work_dir}/progress"
        ),
        replay,
    )
    return read_archive(spark, f"{work_dir}/archive")


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a consumer receives when it resumes from the committed offsets."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark)
    received_path = f"{work_dir}/received"
    messages = dataset.message_stream(in_order=False)
    start_resumed_reader(
        messages, dataset.commits(), received_path, f"{work_dir}/progress"
    ).awaitTermination()
    return (
        received_log(spark, received_path)
        .read()
        .select(*MESSAGE_ID_COLUMNS, "msg_timestamp", "user_id", "start_offset")
    )


def warehouse_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored profile to a new topic and return the decoded messages with their field counts."""
    topic = FolderTopic(spark, new_work_dir(spark))
    republish(Dataset(spark, data_dir), topic)
    field_count_sql = "size(json_object_keys(string(msg_value))) AS field_count"
    return decode_messages(topic.read()).selectExpr(*PROFILE_FIELDS, field_count_sql)
