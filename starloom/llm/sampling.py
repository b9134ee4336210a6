"""Size-bounded sampling of labelled documents for classifier training."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from starloom.sources.folders import Scratch

_HASH_RANGE = 2**52
# Texts larger than 1 / _MIN_TEXTS of the sample's byte budget are excluded.
_MIN_TEXTS = 8


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    inverse_weight: Column | float = 1.0,
) -> pa.Table:
    """Sample whole documents with their `label`, up to `max_rows` rows and `max_bytes` of text in total.

    The sampling key is a hash of `doc_id`, so the rows and their order do not depend on partitioning. Sampling
    probability is inversely proportional to `inverse_weight`. Rows with a null id or label are excluded, and no text
    is shuffled.
    """
    sampling_key = (
        pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE * inverse_weight
    )
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sampled_labels = (
        valid_labels.withColumn("lot", sampling_key)
        .orderBy("lot", "doc_id", "label")
        .limit(max_rows)
    )
    eligible_docs = docs.withColumn("n_bytes", octet_length("text")).filter(
        col("n_bytes") <= max_bytes / _MIN_TEXTS
    )
    with Scratch(docs.sparkSession) as scratch:
        sampled_docs = scratch.stage(
            eligible_docs.join(broadcast(sampled_labels), "doc_id")
        )
        sizes = (
            sampled_docs.select("lot", "n_bytes")
            .orderBy("lot")
            .limit(max_rows + 1)
            .toArrow()
        )
        n_within_budget = min(
            max_rows, int((np.cumsum(sizes["n_bytes"].to_numpy()) <= max_bytes).sum())
        )
        if n_within_budget < len(sizes):
            sampled_docs = sampled_docs.filter(
                col("lot") < sizes["lot"][n_within_budget].as_py()
            )
        sample = sampled_docs.toArrow()
    return sample.sort_by([(name, "ascending") for name in ("lot", "label", "text")])


def shuffled_batches(
    n_rows: int, batch_size: int, epochs: int, min_steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return shuffled row indices for each mini-batch. Small samples get extra epochs to reach about `min_steps`."""
    steps_per_epoch = math.ceil(n_rows / batch_size)
    permutations = (
        rng.permutation(n_rows)
        for _ in range(max(epochs, min_steps // steps_per_epoch))
    )
    return [
        batch
        for permutation in permutations
        for batch in np.array_split(permutation, steps_per_epoch)
    ]
