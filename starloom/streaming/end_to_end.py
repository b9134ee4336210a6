"""Run the producer and the consumer as a single job."""

import math
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.operators.validation import Rule
from starloom.sources.topics import Topic
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import await_streams
from starloom.streaming.consumer import start_consumer
from starloom.streaming.ledger import BatchMetricsLog
from starloom.streaming.producer import start_producer


def run_feed(
    responses: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    state_path: str,
    as_of: date | None = None,
    interval: str | None = None,
    max_seconds: float | None = None,
    rules: Sequence[Rule] | None = None,
    metrics: BatchMetricsLog | None = None,
) -> None:
    """Stream responses through the topic into the warehouse.

    Without an `interval`, the producer gets up to half of `max_seconds` to drain its input, and the consumer drains the
    topic in the remaining time. With one, both run concurrently until either fails or the timeout expires. Each has its
    own checkpoint under `state_path`, alongside the `rejects` and `refusals` tables.
    """
    timeout = math.inf if max_seconds is None else max_seconds
    deadline = time.monotonic() + timeout
    rejects_path = f"{state_path}/rejects"
    checkpoint = f"{state_path}/producer"
    producer = start_producer(
        responses, topic, rejects_path, checkpoint, as_of, interval, rules, metrics
    )
    try:
        if not interval:
            await_streams(producer, max_seconds=timeout / 2)
        refusals_path, checkpoint = f"{state_path}/refusals", f"{state_path}/consumer"
        consumer = start_consumer(
            topic.stream(),
            warehouse,
            refusals_path,
            checkpoint,
            interval=interval,
            ledger=metrics,
        )
        await_streams(producer, consumer, max_seconds=deadline - time.monotonic())
    finally:
        producer.stop()
