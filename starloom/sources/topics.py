"""The topic between the producer and the consumer, backed by either Kafka or a directory.

Both implementations return the `TOPIC_SCHEMA` columns plus `source_id`, the ID of the message's source
record. It is sent as metadata alongside the value and is null if the sender did not set it.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from starloom.model import DEFAULT_TOPIC, TOPIC_SCHEMA
from starloom.sources.folders import Folder
from starloom.sources.tables import (
    BatchLog,
    max_batch_bytes,
    range_partition_and_sort,
    stream_parquet,
)

_DELIVERED_SCHEMA = {**TOPIC_SCHEMA, "source_id": "bigint"}
_EARLIEST_OFFSET = -2
_CREATION_TIME = 0
# Approximate on-disk size of a message, used to give Kafka and file-based batches the same default size.
_STORED_MESSAGE_BYTES = 250


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    def stream(self) -> DataFrame:
        """Subscribe to the topic."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish rows of `msg_value` and `source_id` as messages with a null key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: a retried batch may produce duplicates, which downstream loads deduplicate by key.
    `options` are passed through to the connector, e.g. for security settings and `minPartitions`.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    max_messages: int | None = None
    fail_on_data_loss: bool = False
    starting_offsets: str = "earliest"
    max_block_ms: int = 5000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def starting_at(
        self, saved_offsets: Mapping[int, int], partitions: int
    ) -> "KafkaTopic":
        """Return a copy that reads from `saved_offsets`. Partitions without one start at the earliest offset."""
        offsets = {
            str(partition): saved_offsets.get(partition, _EARLIEST_OFFSET)
            for partition in range(partitions)
        }
        return replace(self, starting_offsets=json.dumps({self.name: offsets}))

    def stream(self) -> DataFrame:
        max_offsets = (
            self.max_messages
            or max_batch_bytes(self.spark) // _STORED_MESSAGE_BYTES + 1
        )
        return self._load(
            self.spark.readStream.options(maxOffsetsPerTrigger=max_offsets)
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        records = messages.selectExpr(
            "msg_value AS value",
            "array(struct('source_id' AS key, CAST(CAST(source_id AS string) AS binary) AS value)) AS headers",
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.max.block.ms": self.max_block_ms,
            "topic": self.name,
        }
        records.write.format("kafka").options(**{**options, **self.options}).mode(
            "append"
        ).save()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": self.fail_on_data_loss,
            "includeHeaders": True,
        }
        records = reader.format("kafka").options(**{**options, **self.options}).load()
        return records.selectExpr(
            "CAST(partition AS bigint) AS msg_partition",
            "offset AS msg_offset",
            "topic",
            "timestamp AS msg_timestamp",
            "timestampType AS timestamp_type",
            "key AS msg_key",
            "value AS msg_value",
            "TRY_CAST(CAST(get(filter(headers, h -> h.key = 'source_id'), 0).value AS string) AS bigint) AS source_id",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory instead of a broker. Each named batch is published exactly once.

    Each batch is its own topic partition, with offsets ordered by `source_id` and then by input row order. Its files
    hold consecutive offset ranges, so subscribers receive messages in arrival order regardless of their batch size.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    max_files: int | None = None

    def stream(self) -> DataFrame:
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            folder.create()
        return stream_parquet(self.spark, self.path, _DELIVERED_SCHEMA, self.max_files)

    def read(self) -> DataFrame:
        return self._log().read()

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        metadata_columns = {
            "msg_partition": shiftrightunsigned(xxhash64(lit(batch_name)), 1),
            "msg_offset": monotonically_increasing_id(),
            "topic": lit(self.name),
            "msg_timestamp": current_timestamp(),
            "timestamp_type": lit(_CREATION_TIME),
            "msg_key": lit(None).cast("binary"),
        }
        indexed_df = messages.withColumn("row_number", monotonically_increasing_id())
        sorted_df = range_partition_and_sort(indexed_df, ["source_id", "row_number"])
        self._log().append(
            sorted_df.withColumns(metadata_columns), batch_name, keep_order=True
        )

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, _DELIVERED_SCHEMA)
