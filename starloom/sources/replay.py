"""Replay a saved table to a streaming job in chunks, in the original arrival order."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.ranges import (
    compute_range_bounds,
    build_sort_key,
    range_index,
    sample_rows,
)
from starloom.sources.folders import OwnFolder, Scratch
from starloom.sources.tables import range_partition_and_sort, stream_parquet

_SAMPLES_PER_CHUNK = 100
_MIN_ROWS_PER_FILE = 1500
_MAX_ROWS_PER_FILE = 500_000


class Replay:
    """A landing folder that receives all of `df` in `instalments` chunks, covering consecutive ranges of `order_by`.

    Files within a chunk also cover consecutive ranges, so order is preserved for any micro-batch size. Each file holds
    at most 1 / `files` of the rows. By default, a sufficiently large chunk has one file per core.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        instalments: int = 3,
        files: int | None = None,
    ):
        self.instalments = instalments
        self._spark = df.sparkSession
        self._schema = dict(df.dtypes)
        self._landed = 0
        scratch = Scratch(self._spark)
        self._waiting = scratch / "waiting"
        self._landing = scratch / "landing"
        self._landing.create()

        row_count = df.count()
        sort_key = build_sort_key(df, order_by)
        sample = sample_rows(
            df.select(sort_key.alias("place")),
            row_count,
            instalments * _SAMPLES_PER_CHUNK,
        )
        bounds = compute_range_bounds([row.place for row in sample], instalments)
        if files is None:
            files = min(
                instalments * self._spark.sparkContext.defaultParallelism,
                row_count // _MIN_ROWS_PER_FILE + 1,
            )
        sorted_df = range_partition_and_sort(
            df.withColumn("instalment", range_index(sort_key, bounds)),
            ["instalment", *order_by],
        )
        writer = sorted_df.write.option(
            "maxRecordsPerFile", min(_MAX_ROWS_PER_FILE, math.ceil(row_count / files))
        )
        writer.partitionBy("instalment").parquet(self._waiting.path)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream rows from the landing folder, reading at most `max_files` files per batch."""
        return stream_parquet(self._spark, self._landing.path, self._schema, max_files)

    def land_next(self) -> None:
        """Atomically move the next chunk into the landing folder."""
        chunk_folder = OwnFolder(
            self._spark, f"{self._waiting.path}/instalment={self._landed}"
        )
        if chunk_folder.exists():
            chunk_folder.date_files_in_order()
            chunk_folder.rename(self._landing / str(self._landed))
        self._landed += 1


def replay_in_chunks(
    start_query: Callable[[], StreamingQuery], *replays: Replay
) -> None:
    """Land the replays one chunk at a time, running the query from its checkpoint to termination after each chunk."""
    for _ in range(max(replay.instalments for replay in replays)):
        for replay in replays:
            replay.land_next()
        start_query().awaitTermination()
