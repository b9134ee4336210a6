"""A snapshot of the whole feed: responses, topic, consumer offsets and warehouse in one folder."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ARRIVAL_COLUMNS, COMMIT_SCHEMA, TOPIC_SCHEMA, Table
from starloom.sources.folders import Folder, Scratch
from starloom.sources.replay import Replay
from starloom.sources.responses import read_responses, stream_responses
from starloom.sources.tables import (
    max_batch_bytes,
    read_parquet,
    range_partition_and_sort,
)
from starloom.sources.topics import FolderTopic

_RESPONSES = "api_responses"
_MESSAGES = "topic_messages"

# Spark's minimum file split size is 4 MB, but 512 KB of compressed JSON is enough to keep a core busy.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_JSON_BYTES_PER_TASK = 512 * 1024
_SORTED_BYTES_PER_TASK = 8 * 1024 * 1024
_BYTES_PER_FIELD = 8


def _estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate a flat DataFrame's in-memory size. File size is unreliable because JSON compression ratios vary widely."""
    length_exprs = [
        f"zeroifnull(octet_length({name}))"
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    row_bytes_sql = " + ".join(
        [f"{_BYTES_PER_FIELD * len(df.columns)}L", *length_exprs]
    )
    return df.selectExpr(f"zeroifnull(sum({row_bytes_sql}))").first()[0]


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the `<name>.parquet` tables under `path`. `as_of` is the reference date for computing ages."""

    spark: SparkSession
    path: str
    as_of: date = date(2025, 1, 1)

    def responses(self) -> DataFrame:
        """Read the landed responses, repartitioned for parsing if needed."""
        return self._for_parsing(self._scan_responses(), _RESPONSES)

    def response_stream(self, in_order: bool = True) -> DataFrame:
        """Stream the responses, preserving their original order across batches if `in_order` is true."""
        path = self._location(_RESPONSES)
        if in_order:
            path = self._in_batch_order(self._scan_responses(), path, ["response_id"])
        return self._for_parsing(stream_responses(self.spark, path), _RESPONSES)

    def response_replay(self, instalments: int = 3, files: int | None = None) -> Replay:
        """Create a replay of the responses in their original order."""
        return Replay(self._scan_responses(), ["response_id"], instalments, files)

    def topic(self) -> FolderTopic:
        """Return the saved topic for consumers to subscribe to."""
        return FolderTopic(self.spark, self._location(_MESSAGES))

    def envelopes(self) -> DataFrame:
        """Read the topic's messages without repartitioning, for jobs that parse no values before their first shuffle."""
        return read_parquet(self.spark, self._location(_MESSAGES), TOPIC_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the topic's messages, repartitioned for parsing if needed."""
        return self._for_parsing(self.envelopes(), _MESSAGES)

    def message_stream(self, in_order: bool = True) -> DataFrame:
        """Stream the topic's messages, preserving arrival order across batches if `in_order` is true."""
        path = self._location(_MESSAGES)
        if in_order:
            path = self._in_batch_order(self.envelopes(), path, ARRIVAL_COLUMNS)
        return self._for_parsing(FolderTopic(self.spark, path).stream(), _MESSAGES)

    def message_replay(self, instalments: int = 3) -> Replay:
        """Create a replay of the topic's messages in arrival order."""
        return Replay(self.envelopes(), ARRIVAL_COLUMNS, instalments)

    def commits(self) -> DataFrame:
        """Read the consumer's committed offsets."""
        return read_parquet(self.spark, self._location("offset_commits"), COMMIT_SCHEMA)

    def read(self, table: Table) -> DataFrame:
        """Read the snapshot of a warehouse table."""
        return read_parquet(
            self.spark, self._location(f"stored_{table.name}"), table.schema
        )

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _scan_responses(self) -> DataFrame:
        return read_responses(self.spark, self._location(_RESPONSES))

    def _in_batch_order(self, df: DataFrame, path: str, order_by: Sequence[str]) -> str:
        """Return a path whose micro-batches cover consecutive ranges of `order_by`.

        Writes a sorted copy unless the table fits in a single batch.
        """
        table_bytes = Folder(self.spark, path).size_in_bytes()
        batch_bytes = max_batch_bytes(self.spark)
        if table_bytes <= batch_bytes:
            return path
        num_files = math.ceil(
            max(
                _estimate_in_memory_bytes(df) / _SORTED_BYTES_PER_TASK,
                2 * table_bytes / batch_bytes,
            )
        )
        return (
            (Scratch(self.spark) / "sorted")
            .publish(range_partition_and_sort(df, order_by, num_files), keep_order=True)
            .path
        )

    def _for_parsing(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a table if its scan would leave most cores idle. Large tables are not shuffled."""
        table_bytes = Folder(self.spark, self._location(name)).size_in_bytes()
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            table_bytes // _JSON_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_partitions)
            if num_partitions > 2 * (table_bytes // _MIN_SPLIT_BYTES + 1)
            else df
        )
