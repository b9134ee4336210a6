"""A hash-bucketed table that lets a small batch look up its keys without scanning most files.

Large writes are split by key hash into a power-of-two number of buckets, under `slices=<count>/slice=<bucket id>`.
A key can therefore be in only one bucket per bucket count, or in the unbucketed files from small writes. The directory
names fully describe the layout, so there is no separate index that a crash could leave out of sync.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom.operators.skew import prefilter_by_keys
from starloom.sources.folders import Folder
from starloom.sources.tables import VersionedTable, should_prefilter, read_parquet_dirs

ROWS_PER_APPENDED_BUCKET = 200_000
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each extra core writes its own file, which is not worthwhile below this row count.
_MIN_ROWS_PER_CORE = 50_000


def _bucket_paths(
    version_dir: Folder, num_buckets: int, bucket_ids: set[int]
) -> list[str]:
    """Return the existing paths of the requested buckets, or their parent path if more than half are requested."""
    folder = version_dir / f"slices={num_buckets}"
    if 2 * len(bucket_ids) > num_buckets:
        return [folder.path]
    return [
        bucket.path
        for bucket in (folder / f"slice={bucket_id}" for bucket_id in bucket_ids)
        if bucket.exists()
    ]


class BucketedTable(VersionedTable):
    """A `VersionedTable` whose files are bucketed by the hash of `key`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: dict[str, str], key: str
    ):
        super().__init__(spark, path, schema)
        self.key = key
        # Cached table size, refreshed only until it exceeds the prefilter threshold.
        self._measured_bytes = 0

    def append(self, rows: DataFrame, row_count: int = 0) -> None:
        """Append to the current version, bucketed for about `row_count` rows. Buckets are split across spare cores."""
        self.create()
        cores = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE
        )
        bucketed_df, partition_by = self._sliced(
            rows, row_count // ROWS_PER_APPENDED_BUCKET, cores
        )
        bucketed_df.write.mode("append").partitionBy(*partition_by).parquet(
            self.current().path
        )

    def replace(
        self,
        rows: DataFrame,
        on_commit: Callable[[], None] | None = None,
        buckets: int | None = None,
    ) -> None:
        """Overwrite the table with `rows` in at most `buckets` buckets. The default targets `TARGET_FILE_BYTES`."""
        if buckets is None:
            buckets = self.size_in_bytes() // TARGET_FILE_BYTES
        self._publish_version(*self._sliced(rows, buckets), on_commit)

    def read_matching(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in `batch_df`, which should be cached."""
        if not should_prefilter(self._measured_bytes):
            self._measured_bytes = self.size_in_bytes()
        if not should_prefilter(self._measured_bytes):
            return self._read(self.current() if self._measured_bytes else None)
        folder = self.current()
        names = folder.names()
        paths = (
            [f"{folder.path}/part-*"]
            if any(name.startswith("part-") for name in names)
            else []
        )
        if bucket_counts := [
            int(name.removeprefix("slices="))
            for name in names
            if name.startswith("slices=")
        ]:
            bucket_ids = [
                i
                for [i] in batch_df.select(self._slice(max(bucket_counts)))
                .distinct()
                .collect()
            ]
            paths += [
                path
                for n in bucket_counts
                for path in _bucket_paths(folder, n, {i % n for i in bucket_ids})
            ]
        return prefilter_by_keys(
            read_parquet_dirs(self.spark, paths, self.schema), batch_df, [self.key]
        )

    def _slice(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets)).cast("int")

    def _sliced(
        self, rows: DataFrame, max_buckets: int, min_tasks: int = 0
    ) -> tuple[DataFrame, Sequence[str]]:
        if max_buckets < 2:
            return self._in_order(rows), []
        buckets = 2 ** (max_buckets.bit_length() - 1)
        bucketed_df = self._in_order(rows).withColumns(
            {"slices": lit(buckets), "slice": self._slice(buckets)}
        )
        # The task count is a multiple of the bucket count, so each task writes to a single bucket.
        num_tasks = buckets * max(1, math.ceil(min_tasks / buckets))
        return bucketed_df.repartitionById(num_tasks, self._slice(num_tasks)), [
            "slices",
            "slice",
        ]

    def _read(self, folder: Folder | None) -> DataFrame:
        return read_parquet_dirs(
            self.spark, [folder.path] if folder else [], self.schema
        )
