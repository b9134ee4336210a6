"""Compact the small files that streaming appends create in the warehouse."""

import math
from typing import NamedTuple

from starloom.model import TABLES, Table
from starloom.runtime import map_concurrently
from starloom.sources.slices import TARGET_FILE_BYTES
from starloom.sources.warehouse import ParquetWarehouse


class CompactionResult(NamedTuple):
    """A table's data file counts before and after compaction."""

    table_name: str
    files_before: int
    files_after: int


def compact(
    warehouse: ParquetWarehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite each table into partitions of one to two times `target_bytes`, and swap them in atomically.

    Later loads then read only the partitions that cover their keys. A table is skipped unless compaction would at
    least halve its file count.
    """

    def count_files(table: Table) -> int:
        return len(warehouse.read(table).inputFiles())

    def compact_table(table: Table) -> CompactionResult:
        files_before = count_files(table)
        target_files = max(1, math.ceil(warehouse.size_in_bytes(table) / target_bytes))
        if files_before >= 2 * target_files:
            df = warehouse.read(table)
            warehouse.replace(
                table, df if target_files > 1 else df.coalesce(1), target_files
            )
        return CompactionResult(table.name, files_before, count_files(table))

    return map_concurrently(warehouse.spark, compact_table, TABLES)
