"""Helpers for running vectorised Python functions over texts in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.folders import Scratch

SLICE_BYTES = 2 * 1024 * 1024
# Per-row overhead added to the text size. It limits the number of rows in a slice of short texts.
_ROW_BYTES = 1024
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = Scratch(spark) / f"{package_dir.name}-modules.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified_path())
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of whole texts. A slice exceeds `max_bytes` by at most the size of its first text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. `text` must be non-null, and `func` must return the columns of `schema`."""
    ship_library(df.sparkSession)
    batch_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], max_bytes):
                yield pa.record_batch(list(func(batch[row_slice])), schema=batch_schema)
                # Workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)
