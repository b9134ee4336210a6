"""Tests for the options and data exchanged with Spark's Kafka connector, which is stubbed out."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from starloom.cli import main
from starloom.model import TOPIC_SCHEMA
from starloom.sources.topics import KafkaTopic
from tests.feed import bag


class StubConnector:
    """Captures options and written rows, and returns those rows with the Kafka source schema."""

    def __init__(self):
        self.options = {}
        self.written = None

    def configure(self, builder, **options):
        self.options |= options
        return builder

    def save(self, writer):
        self.written = writer._df

    def load(self):
        return self.written.selectExpr(
            "binary(NULL) AS key",
            "value",
            "'profiles' AS topic",
            "3 AS partition",
            "7L AS offset",
            "timestamp_seconds(0) AS timestamp",
            "0 AS timestampType",
            "headers",
        )


@pytest.fixture
def connector(monkeypatch):
    stub = StubConnector()
    for builder in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder, "format", lambda self, name: stub.configure(self, format=name)
        )
        monkeypatch.setattr(
            builder, "options", lambda self, **options: stub.configure(self, **options)
        )
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", lambda self: stub.load())
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: stub.save(self))
    return stub


@pytest.fixture
def topic(spark, connector):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "profiles",
        max_messages=500,
        options={"minPartitions": "64"},
    )
    topic.publish(
        spark.sql("SELECT 42L AS source_id, binary('{}') AS msg_value"), "first"
    )
    return topic


def test_messages_are_sent_without_a_key(topic, connector):
    assert connector.written.columns == ["value", "headers"]
    assert (
        connector.options.items()
        >= {"format": "kafka", "topic": "profiles", "kafka.max.block.ms": 5000}.items()
    )


def test_read_maps_kafka_records_to_topic_schema(topic):
    df = topic.read()
    assert dict(df.dtypes) == {**TOPIC_SCHEMA, "source_id": "bigint"}
    assert bag(df, "msg_partition", "msg_offset", "string(msg_value)", "source_id") == {
        (3, 7, "{}", 42): 1
    }


def test_stream_is_rate_limited_tolerates_data_loss_and_starts_at_saved_offsets(
    topic, connector
):
    topic.starting_at({1: 2**33}, partitions=2).stream()
    expected = {
        "subscribe": "profiles",
        "maxOffsetsPerTrigger": 500,
        "failOnDataLoss": False,
        "minPartitions": "64",
    }
    assert connector.options.items() >= expected.items()
    assert json.loads(connector.options["startingOffsets"]) == {
        "profiles": {"0": -2, "1": 2**33}
    }


def test_cli_forwards_kafka_address_and_options(spark, connector, tmp_path):
    (tmp_path / "kafka.json").write_text('{"kafka.security.protocol": "SSL"}')
    address = "kafka://a.example:9092,b.example:9092/seed"
    main(
        [
            "republish",
            "--warehouse",
            str(tmp_path),
            "--topic",
            address,
            "--kafka-options",
            f"{tmp_path}/kafka.json",
        ]
    )
    assert (
        connector.options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    )
    assert (
        connector.options.items()
        >= {"topic": "seed", "kafka.security.protocol": "SSL"}.items()
    )
