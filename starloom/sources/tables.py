"""Parquet tables with crash-safe, idempotent writes."""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from starloom.model import to_ddl
from starloom.operators.skew import prefilter_by_keys
from starloom.sources.folders import STAGING_PREFIX, Folder, OwnFolder

LARGE_TABLE_BYTES = 64 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.starloom.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024
_BATCHES_PER_HISTORY = 32


def should_prefilter(size_in_bytes: int) -> bool:
    """Return whether a table is large enough to be worth prefiltering before a join with a batch."""
    return size_in_bytes > LARGE_TABLE_BYTES


def max_batch_bytes(spark: SparkSession, history_bytes: int = 0) -> int:
    """Return the batch size limit used when no other is given: the session setting, or a per-core default.

    A full batch has to look up its keys against all stored keys. The default therefore also scales with
    `history_bytes`, which keeps the total lookup cost of a backlog linear in its size.
    """
    default = max(
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        history_bytes // _BATCHES_PER_HISTORY,
    )
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def batch_limit_option(
    spark: SparkSession, max_files: int | None = None, history_bytes: int = 0
) -> dict[str, int]:
    """Return the reader option that limits a file stream's batch size. A batch always includes at least one file."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {"maxBytesPerTrigger": max_batch_bytes(spark, history_bytes)}


def read_parquet(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: dict[str, str]
) -> DataFrame:
    """Recursively read the Parquet files under `paths`, without partition discovery."""
    if not paths:
        return empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(*paths, recursiveFileLookup=True)


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition `rows` by `order_by` and sort each partition, for an order-preserving write."""
    return rows.repartitionByRange(
        *([files] if files else []), *order_by
    ).sortWithinPartitions(*order_by)


def stream_parquet(
    spark: SparkSession, path: str, schema: dict[str, str], max_files: int | None = None
) -> DataFrame:
    """Stream the files under `path`, oldest first, in batches limited by `max_files` or else `max_batch_bytes`.

    Spark cannot monitor a plain file path, so a single file is streamed through a glob that matches only that file.
    """
    folder = Folder(spark, path)
    limit_option = batch_limit_option(
        spark, max_files, folder.size_in_bytes() if folder.exists() else 0
    )
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **limit_option
    )
    if folder.is_file():
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: dict[str, str]
) -> DataFrame:
    """Build a small DataFrame of strings, numbers and booleans without starting a Python worker."""
    rows_json = lit(json.dumps([dict(zip(schema, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{to_ddl(schema)}>>"))
    )


class _FolderTable:
    """A Parquet table with an explicit schema, stored in a directory that may not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: dict[str, str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def current(self) -> Folder | None:
        """Return the table's data directory, or None before the first write."""
        return self.folder if self.folder.exists() else None

    def exists(self) -> bool:
        return self.current() is not None

    def size_in_bytes(self) -> int:
        folder = self.current()
        return folder.size_in_bytes() if folder else 0

    def read(self) -> DataFrame:
        return self._read(self.current())

    def _read(self, folder: Folder | None) -> DataFrame:
        if folder is None:
            return empty_df(self.spark, self.schema)
        return self._in_order(read_parquet(self.spark, folder.path, self.schema))

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return (
            rows if rows.columns == list(self.schema) else rows.selectExpr(*self.schema)
        )


class BatchLog(_FolderTable):
    """An append-only table with one directory per named batch, which makes batch retries idempotent."""

    def append(
        self, rows: DataFrame, batch_name: str, keep_order: bool = False
    ) -> None:
        """Atomically append a batch, unless one with the same name already exists."""
        target = self._batch(batch_name)
        if not target.exists():
            target.publish(self._in_order(rows), self.partition_by, keep_order)

    def read_batch(self, batch_name: str) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if it does not exist."""
        folder = self._batch(batch_name)
        return self._read(folder if folder.exists() else None)

    def _batch(self, name: str) -> Folder:
        return self.folder / f"batch={name}"


class KeyedLog(_FolderTable):
    """An append-only table that skips rows whose key already exists."""

    def append(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows with new keys. `rows` must be unique by `key`. A large log is prefiltered on read."""
        existing = (
            prefilter_by_keys(self.read(), rows, key)
            if should_prefilter(self.size_in_bytes())
            else self.read()
        )
        new_rows = self._in_order(rows.join(existing, list(key), "left_anti"))
        new_rows.write.mode("append").partitionBy(*self.partition_by).parquet(
            self.folder.path
        )


class VersionedTable(_FolderTable):
    """A table that is overwritten in full. The current version is the highest-numbered `v` directory.

    An overwrite commits with a single rename, so an interruption leaves either the old data or the new. The
    previous version is deleted if this instance wrote it. Versions from earlier runs are left to the
    owner's retention job, which can list them with `superseded`. Assumes a single writer at a time.
    """

    _written: OwnFolder | None = None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._written = OwnFolder(self.spark, self._version(0).path)
            self._written.create()

    def current(self) -> Folder | None:
        versions = self._numbers()
        return self._version(versions[-1]) if versions else None

    def superseded(self) -> list[str]:
        """Return the paths of old versions still on disk and of staging directories orphaned by a crash."""
        old_versions = [self._version(number) for number in self._numbers()[:-1]]
        staging_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(STAGING_PREFIX)
        ]
        return [folder.path for folder in old_versions + staging_dirs]

    def replace(
        self, rows: DataFrame, on_commit: Callable[[], None] | None = None
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from it. `on_commit` runs while both versions exist."""
        self._publish_version(self._in_order(rows), self.partition_by, on_commit)

    def _publish_version(
        self, rows: DataFrame, partition_by: Sequence[str], on_commit: Callable | None
    ) -> None:
        previous_version = self._written
        self._written = self._version(max(self._numbers(), default=0) + 1).publish(
            rows, partition_by
        )
        if on_commit:
            on_commit()
        if previous_version:
            previous_version.remove()

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v\d{8}", name)
        )

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:08d}"
