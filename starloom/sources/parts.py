"""Tables written by a single stream and partitioned (e.g. by day) so a batch reads and writes only affected partitions.

Rows are stored under `part=<part>/batch=<batch>`. Each folder is committed by an atomic rename and is then immutable,
and a batch reads only earlier batches' output. Retries are therefore idempotent: a retried batch reads the same rows
and completes its write.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.sources.folders import STAGING_PREFIX, Folder, OwnFolder
from starloom.sources.tables import read_parquet_dirs


class _PartitionedFiles:
    """Parquet files partitioned by the `part` expression. The number of partitions must be small enough to list."""

    def __init__(
        self, spark: SparkSession, path: str, schema: dict[str, str], part: Column
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.part = part.cast("string")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, which should be cached."""
        return [part for [part] in df.select(self.part).distinct().collect()]

    def _write(self, df: DataFrame, batch_name: str) -> dict[str, OwnFolder]:
        """Write a batch, skipping partitions it has already committed, and return the new folders."""
        staging_folder = OwnFolder(
            self.spark, f"{self.folder.path}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        )
        written = {}
        try:
            partitioned = df.select(*self.schema, self.part.alias("part")).hint(
                "rebalance", "part"
            )
            partitioned.write.partitionBy("part").parquet(staging_folder.path)
            for name in filter(
                lambda name: name.startswith("part="), staging_folder.names()
            ):
                target = OwnFolder(
                    self.spark, f"{self.folder.path}/{name}/batch={batch_name}"
                )
                if not target.exists():
                    (self.folder / name).create()
                    (staging_folder / name).rename(target)
                    written[name] = target
        finally:
            staging_folder.remove()
        return written

    def _batches(self, part: str, without: str | None = None) -> list[str]:
        """Return a partition's batch paths from oldest to newest, excluding the batch named by `without`."""
        folder = self.folder / f"part={part}"
        return [
            f"{folder.path}/{name}"
            for name in sorted(folder.names())
            if name != f"batch={without}"
        ]


class PartitionedLog(_PartitionedFiles):
    """An append-only partitioned table."""

    def append(self, df: DataFrame, batch_name: str) -> None:
        self._write(df, batch_name)

    def read(self) -> DataFrame:
        return read_parquet_dirs(
            self.spark, [self.folder.path] if self.folder.exists() else [], self.schema
        )

    def read_before(self, batch_name: str, partitions: Iterable[str]) -> DataFrame:
        """Read the rows that earlier batches appended to the given partitions."""
        paths = [
            path
            for part in partitions
            for path in self._batches(part, without=batch_name)
        ]
        return read_parquet_dirs(self.spark, paths, self.schema)

    def size_in_bytes(self, partitions: Iterable[str]) -> int:
        folders = (self.folder / f"part={part}" for part in partitions)
        return sum(folder.size_in_bytes() for folder in folders if folder.exists())


class PartitionedTable(_PartitionedFiles):
    """A table whose partitions are overwritten individually. A partition's latest batch holds its current data.

    Superseded batches are deleted only if this instance wrote them. Batches from earlier runs are left to the
    owner's retention job.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: dict[str, str], part: Column
    ):
        super().__init__(spark, path, schema, part)
        self._written: dict[str, OwnFolder] = {}

    def replace_parts(self, df: DataFrame, batch_name: str) -> None:
        """Overwrite the partitions present in `df` with its rows."""
        for name, folder in self._write(df, batch_name).items():
            if name in self._written:
                self._written[name].remove()
            self._written[name] = folder

    def read(self) -> DataFrame:
        names = self.folder.names()
        return self.read_before(
            None,
            [name.removeprefix("part=") for name in names if name.startswith("part=")],
        )

    def read_before(
        self, batch_name: str | None, partitions: Iterable[str]
    ) -> DataFrame:
        """Read the latest version of the given partitions, ignoring the output of `batch_name`."""
        paths = [
            path
            for part in partitions
            for path in self._batches(part, without=batch_name)[-1:]
        ]
        return read_parquet_dirs(self.spark, paths, self.schema)
