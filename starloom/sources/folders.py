"""Folders on the cluster's shared file system, and scratch space for intermediate tables."""

import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import is_local

STAGING_PREFIX = ".draft-"
# Spark part file names contain the task number, the job ID and a per-task file counter.
_PART_FILE = re.compile(r"part-(\d+)-.*-c(\d+)\.")


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme. A catalog would resolve a relative path against its own folder."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the names of the folder's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def settle(self, setting: str, value: str) -> str:
        """Return a write-once setting for this folder, initializing it to `value` if unset."""
        if not (self / f"_{setting}").names():
            (self / f"_{setting}/{value}").create()
        return (self / f"_{setting}").names()[0]

    def rename(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        keep_order: bool = False,
    ) -> "OwnFolder":
        """Atomically create this folder from `rows`, so readers never see a partial write.

        With `keep_order`, a stream reads the files of sorted rows in that order, regardless of its batch size limit.
        """
        staging_folder = OwnFolder(
            self.spark,
            f"{self.qualified_path().rpartition('/')[0]}/{STAGING_PREFIX}{uuid.uuid4().hex}",
        )
        try:
            rows.write.partitionBy(*partition_by).parquet(staging_folder.path)
            if keep_order:
                staging_folder.date_files_in_order()
            staging_folder.rename(self)
        except Exception:
            staging_folder.remove()
            raise
        return OwnFolder(self.spark, self.path)


class OwnFolder(Folder):
    """A folder created by the current run. The library never deletes any other folders."""

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def date_files_in_order(self) -> None:
        """Set increasing modification times on one write's part files, since Spark's file streams sort by that time."""
        matches = filter(None, map(_PART_FILE.match, self.names()))
        for match in sorted(matches, key=lambda match: tuple(map(int, match.groups()))):
            self._files.setTimes(
                (self / match.string)._location, time.time_ns() // 1_000_000, -1
            )
            time.sleep(0.001)


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    if not _configured_root(spark):
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return _configured_root(spark)


class Scratch(OwnFolder):
    """A new folder under `spark.checkpoint.dir`. Used as a context manager, it is removed on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_checkpoint_root(spark).rstrip('/')}/starloom-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet in this folder. The result has truncated lineage and survives executor loss."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch space, retaining the files so the caller can read them later."""
    return Scratch(rows.sparkSession).stage(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in scratch space for the duration of the block. Unlike caching, this suits any table size."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.stage(rows)


def new_work_dir(spark: SparkSession) -> str:
    """The path of a new folder under `spark.checkpoint.dir`."""
    return Scratch(spark).path
