"""Run the feed's jobs from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.ages import refresh_ages
from starloom.jobs.columns import backfill_columns
from starloom.jobs.compaction import compact
from starloom.jobs.dead_letters import dead_letter_log, replay_dead_letters
from starloom.jobs.erasure import (
    IncompleteErasureError,
    erase_users,
    exclude_user_messages,
)
from starloom.jobs.exports import republish
from starloom.jobs.load import backfill, merge_backlog
from starloom.jobs.repair import repair_orphans
from starloom.jobs.revalidation import revalidate
from starloom.jobs.scrubbing import scrub_messages, scrub_responses
from starloom.model import COMMIT_SCHEMA, DEFAULT_TOPIC, TABLES_BY_NAME
from starloom.operators.messages import erasure_requests, latest_committed_offsets
from starloom.operators.validation import (
    Rule,
    override_rules,
    profile_rules,
    stored_profile_rules,
)
from starloom.plans.catalog import all_queries
from starloom.sources.folders import Folder
from starloom.sources.jdbc import JdbcWarehouse
from starloom.sources.responses import read_responses, stream_bodies, stream_responses
from starloom.sources.tables import read_parquet
from starloom.sources.topics import FolderTopic, KafkaTopic, Topic
from starloom.sources.warehouse import ErasableWarehouse, ParquetWarehouse
from starloom.streaming.archive import read_archive, start_archive, start_resumed_reader
from starloom.streaming.batches import await_streams
from starloom.streaming.consumer import start_consumer
from starloom.streaming.end_to_end import run_feed
from starloom.streaming.ledger import BatchMetricsLog
from starloom.streaming.producer import start_producer

Arguments = argparse.Namespace


def _read_json_file(path: str) -> dict[str, str]:
    """Read options from a JSON file, which keeps secrets out of the process list and shell history."""
    return json.loads(Path(path).read_text())


_OPTIONS = {
    "--responses": {
        "required": True,
        "help": "folder that API responses land in, as Parquet files",
    },
    "--raw": {
        "action": "store_true",
        "help": "the responses are bare bodies, in .json files and .jsonl lines",
    },
    "--rules": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file that maps a reason to the SQL condition that rejects for it, or to null to waive it",
    },
    "--columns": {
        "required": True,
        "nargs": "+",
        "metavar": "NAME=PATH",
        "help": "such as first_name=name.first",
    },
    "--archive": {"required": True, "help": "folder that `archive` wrote"},
    "--commits": {
        "required": True,
        "help": "Parquet table of a consumer's saved positions",
    },
    "--partitions": {
        "type": int,
        "help": "of a Kafka topic; with it, messages already read are not even fetched",
    },
    "--topic": {
        "required": True,
        "help": "kafka://HOST:PORT[,HOST:PORT][/NAME], or a folder that stands in for it",
    },
    "--kafka-options": {
        "type": _read_json_file,
        "help": "JSON file with security and other options for the connector",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of Parquet tables, or a jdbc: URL",
    },
    "--database": {
        "help": "name under which a Parquet warehouse appears in the catalog"
    },
    "--connection": {
        "type": _read_json_file,
        "help": "JSON file with the user, password and other JDBC properties",
    },
    "--state": {
        "required": True,
        "help": "folder for checkpoints and for all rows that were not loaded",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day that ages and tenure are counted to; default today",
    },
    "--interval": {
        "help": "such as '1 minute': keep running. Without it, take what has arrived and end"
    },
    "--max-seconds": {
        "type": float,
        "help": "stop after this long, at the end of a batch; the next run resumes",
    },
    "--max-files": {
        "type": int,
        "help": "most files per batch, where a folder is read",
    },
    "--max-messages": {
        "type": int,
        "help": "most messages per batch, where Kafka is streamed",
    },
    "--tables": {
        "nargs": "+",
        "choices": TABLES_BY_NAME,
        "default": list(TABLES_BY_NAME),
        "help": "default all",
    },
    "--dead-letters": {
        "action": "store_true",
        "help": "save the rows of a failed write and go on",
    },
    "--data": {"required": True, "help": "folder of a saved dataset"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of those that `queries` lists",
    },
}
_PRODUCER_OPTIONS = ["--responses", "--raw", "--rules", "--as-of"]
_TOPIC_OPTIONS = ["--topic", "--kafka-options", "--max-messages"]
_WAREHOUSE_OPTIONS = ["--warehouse", "--database", "--connection"]
_STREAM_OPTIONS = ["--state", "--interval", "--max-seconds", "--max-files"]


def _open_topic(
    spark: SparkSession, args: Arguments, max_files: int | None = None
) -> Topic:
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic, max_files=max_files)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark,
        servers,
        name or DEFAULT_TOPIC,
        args.max_messages,
        options=args.kafka_options or {},
    )


def _open_warehouse(spark: SparkSession, args: Arguments) -> ErasableWarehouse:
    if args.warehouse.startswith("jdbc:"):
        return JdbcWarehouse(spark, args.warehouse, args.connection)
    return ParquetWarehouse(spark, args.warehouse, args.database)


def _open_parquet_warehouse(spark: SparkSession, args: Arguments) -> ParquetWarehouse:
    if args.warehouse.startswith("jdbc:"):
        raise SystemExit("this job rewrites files, so --warehouse must be a folder")
    return ParquetWarehouse(spark, args.warehouse, args.database)


def _read_response_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return (stream_bodies if args.raw else stream_responses)(
        spark, args.responses, args.max_files
    )


def _load_rules(args: Arguments) -> list[Rule]:
    return override_rules(profile_rules(), args.rules)


def _open_ledger(spark: SparkSession, args: Arguments) -> BatchMetricsLog:
    return BatchMetricsLog(spark, f"{args.state}/ledger")


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(truncate=False)


def _show_superseded(warehouse: ErasableWarehouse) -> None:
    for path in warehouse.superseded():
        print(f"superseded, and yours to delete: {path}")


def _produce(spark: SparkSession, args: Arguments) -> None:
    """Validate landed responses and publish the valid profiles."""
    responses = _read_response_stream(spark, args)
    topic = _open_topic(spark, args)
    metrics_log = _open_ledger(spark, args)
    rejects_path = f"{args.state}/rejects"
    checkpoint = f"{args.state}/producer"
    producer = start_producer(
        responses,
        topic,
        rejects_path,
        checkpoint,
        args.as_of,
        args.interval,
        _load_rules(args),
        metrics_log,
    )
    await_streams(producer, max_seconds=args.max_seconds)


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Load the topic into the warehouse, creating the warehouse if needed."""
    consumer = start_consumer(
        _open_topic(spark, args, args.max_files).stream(),
        _open_warehouse(spark, args),
        refusals_path=f"{args.state}/refusals",
        checkpoint=f"{args.state}/consumer",
        tables=[TABLES_BY_NAME[name] for name in dict.fromkeys(args.tables)],
        dead_letters_path=f"{args.state}/dead_letters" if args.dead_letters else None,
        interval=args.interval,
        ledger=_open_ledger(spark, args),
    )
    await_streams(consumer, max_seconds=args.max_seconds)


def _feed(spark: SparkSession, args: Arguments) -> None:
    """Run the producer and consumer together."""
    endpoints = (
        _read_response_stream(spark, args),
        _open_topic(spark, args),
        _open_warehouse(spark, args),
    )
    run_feed(
        *endpoints,
        args.state,
        args.as_of,
        args.interval,
        args.max_seconds,
        _load_rules(args),
        _open_ledger(spark, args),
    )


def _show_ledger(spark: SparkSession, args: Arguments) -> None:
    """Show producer and consumer record counts by target and outcome."""
    totals = _open_ledger(spark, args).totals()
    totals.orderBy("target", "outcome").show(totals.count(), truncate=False)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the topic's raw messages to a table partitioned by day."""
    messages = _open_topic(spark, args, args.max_files).stream()
    archive_query = start_archive(
        messages, args.output, f"{args.state}/archive", args.interval
    )
    await_streams(archive_query, max_seconds=args.max_seconds)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume from a previous consumer's committed offsets and save the unread messages."""
    topic = _open_topic(spark, args, args.max_files)
    commits = read_parquet(spark, args.commits, COMMIT_SCHEMA)
    if isinstance(topic, KafkaTopic) and args.partitions:
        offsets = latest_committed_offsets(commits).filter(
            f"msg_partition BETWEEN 0 AND {args.partitions - 1}"
        )
        topic = topic.starting_at(dict(offsets.collect()), args.partitions)
    reader = start_resumed_reader(
        topic.stream(), commits, args.output, f"{args.state}/resumed", args.interval
    )
    await_streams(reader, max_seconds=args.max_seconds)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the warehouse directly from archived responses."""
    responses = read_responses(spark, args.responses)
    quarantine_path = f"{args.state}/quarantined_responses"
    _show_counts(
        backfill(
            responses,
            _open_warehouse(spark, args),
            quarantine_path,
            args.as_of,
            _load_rules(args),
        ),
        "outcome",
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a topic's backlog in one batch, loading only messages valid for all six tables and skipping erased users."""
    messages = _open_topic(spark, args).read()
    backlog = exclude_user_messages(messages, erasure_requests(messages))
    merge_backlog(
        backlog, _open_warehouse(spark, args), f"{args.state}/quarantined_messages"
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay the dead letters that the consumer saved during an outage."""
    dead_letters = dead_letter_log(spark, f"{args.state}/dead_letters").read()
    _show_counts(
        replay_dead_letters(dead_letters, _open_warehouse(spark, args)),
        "table_name",
        "outcome",
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Restore stored users' missing rows from the topic."""
    _show_counts(
        repair_orphans(_open_topic(spark, args).read(), _open_warehouse(spark, args)),
        "table_name",
        "repaired",
    )


def _republish(spark: SparkSession, args: Arguments) -> None:
    """Publish every stored profile to seed a new topic."""
    republish(_open_warehouse(spark, args), _open_topic(spark, args))


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase users with a tombstone in the topic. Fails if superseded directories may still contain their data."""
    warehouse = _open_warehouse(spark, args)
    try:
        _show_counts(
            erase_users(erasure_requests(_open_topic(spark, args).read()), warehouse),
            "table_name",
        )
    except IncompleteErasureError as error:
        raise SystemExit(str(error)) from error


def _scrub(spark: SparkSession, args: Arguments) -> None:
    """Copy the responses and the topic archive, excluding the raw records of users with a tombstone in the archive."""
    archive = read_archive(spark, args.archive)
    user_ids = erasure_requests(archive)
    if not Folder(spark, f"{args.output}/responses").exists():
        scrub_responses(
            read_responses(spark, args.responses), user_ids, f"{args.output}/responses"
        )
    scrub_messages(archive, user_ids, f"{args.output}/messages")


def _revalidate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine stored users that fail the validation rules."""
    warehouse = _open_warehouse(spark, args)
    rules = override_rules(stored_profile_rules(), args.rules)
    _show_counts(
        revalidate(warehouse, rules, f"{args.state}/quarantined_profiles"),
        "reject_reason",
    )
    _show_superseded(warehouse)


def _add_columns(spark: SparkSession, args: Arguments) -> None:
    """Add new profile columns to the user table and backfill them from the responses."""
    warehouse = _open_parquet_warehouse(spark, args)
    paths = dict(column.partition("=")[::2] for column in args.columns)
    backfill_columns(
        read_responses(spark, args.responses), warehouse, paths, _load_rules(args)
    )
    _show_superseded(warehouse)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Recompute the stored ages and years since registration."""
    warehouse = _open_parquet_warehouse(spark, args)
    _show_counts(
        refresh_ages(warehouse, warehouse, args.as_of or date.today()),
        "table_name",
        "is_changed",
    )
    _show_superseded(warehouse)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the warehouse's small files."""
    warehouse = _open_parquet_warehouse(spark, args)
    for result in compact(warehouse):
        print(
            f"{result.table_name}: {result.files_before} -> {result.files_after} files"
        )
    _show_superseded(warehouse)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a saved dataset and write the result as Parquet."""
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


_COMMANDS = {
    "produce": (_produce, [*_PRODUCER_OPTIONS, *_TOPIC_OPTIONS, *_STREAM_OPTIONS]),
    "consume": (
        _consume,
        [
            *_TOPIC_OPTIONS,
            *_WAREHOUSE_OPTIONS,
            *_STREAM_OPTIONS,
            "--tables",
            "--dead-letters",
        ],
    ),
    "feed": (
        _feed,
        [*_PRODUCER_OPTIONS, *_TOPIC_OPTIONS, *_WAREHOUSE_OPTIONS, *_STREAM_OPTIONS],
    ),
    "ledger": (_show_ledger, ["--state"]),
    "archive": (_archive, [*_TOPIC_OPTIONS, "--output", *_STREAM_OPTIONS]),
    "resume": (
        _resume,
        [*_TOPIC_OPTIONS, "--commits", "--partitions", "--output", *_STREAM_OPTIONS],
    ),
    "backfill": (
        _backfill,
        ["--responses", *_WAREHOUSE_OPTIONS, "--state", "--rules", "--as-of"],
    ),
    "merge": (_merge, [*_TOPIC_OPTIONS, *_WAREHOUSE_OPTIONS, "--state"]),
    "replay": (_replay, [*_WAREHOUSE_OPTIONS, "--state"]),
    "repair": (_repair, [*_TOPIC_OPTIONS, *_WAREHOUSE_OPTIONS]),
    "republish": (_republish, [*_WAREHOUSE_OPTIONS, *_TOPIC_OPTIONS]),
    "erase": (_erase, [*_TOPIC_OPTIONS, *_WAREHOUSE_OPTIONS]),
    "scrub": (_scrub, ["--responses", "--archive", "--output"]),
    "revalidate": (_revalidate, [*_WAREHOUSE_OPTIONS, "--state", "--rules"]),
    "add-columns": (
        _add_columns,
        ["--responses", "--warehouse", "--database", "--columns", "--rules"],
    ),
    "refresh": (_refresh, ["--warehouse", "--database", "--as-of"]),
    "compact": (_compact, ["--warehouse", "--database"]),
    "query": (_query, ["name", "--data", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from `spark-submit` or `spark-defaults.conf`."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.job(
        SparkSession.builder.appName(f"starloom {args.command}").getOrCreate(), args
    )
