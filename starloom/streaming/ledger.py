"""Per-batch metrics on record outcomes. Only counts are stored, never row contents."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import BatchLog, literal_df
from starloom.streaming.batches import Batch

log = logging.getLogger(__name__)

# Record counts keyed by (target, outcome), where the target is the topic or a table. Both come from small, fixed sets.
Counts = Counter[tuple[str, str]]
_SCHEMA = {
    "batch_name": "string",
    "target": "string",
    "outcome": "string",
    "records": "bigint",
}


class BatchMetricsLog:
    """A log of per-batch record counts. A producer and a consumer may share one."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = BatchLog(spark, path, _SCHEMA)

    def save(self, batch: Batch, counts: Counts) -> None:
        """Save a batch's counts, unless an earlier attempt already saved them."""
        rows = [(batch.name, *key, count) for key, count in (+counts).items()]
        self._entries.append(literal_df(self._entries.spark, rows, _SCHEMA), batch.name)

    def saved(self, batch: Batch) -> Counts:
        """Return the counts already saved for a batch, which are empty on its first attempt."""
        entries = self._entries.read_batch(batch.name).collect()
        return Counts(
            {(entry.target, entry.outcome): entry.records for entry in entries}
        )

    def record(self, batch: Batch, counts: Counts) -> None:
        """Save a batch's counts and log a summary."""
        self.save(batch, counts)
        summary = ", ".join(
            f"{target} {outcome} {count}"
            for (target, outcome), count in sorted((+counts).items())
        )
        log.info("batch %d: %s", batch.number, summary or "nothing new")

    def totals(self) -> DataFrame:
        """Return the total `records` and the number of contributing `batches` for each target and outcome."""
        by_outcome = self._entries.read().groupBy("target", "outcome")
        return by_outcome.agg(
            F.sum("records").alias("records"), F.count("*").alias("batches")
        )
