"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

The model follows Rendle, "Factorization Machines" (ICDM 2010). Each pair of features interacts through the dot product
of their latent factor vectors. The sum over all pairs is half of (square of sums - sum of squares), so scoring a
document is linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, format_string

from starloom.llm.arrays import (
    SparseRows,
    Tokens,
    lengths_to_offsets,
    hash_texts,
    parent_indices,
    split_lines,
    split_words,
    segment_sums,
    utf8_bytes,
)
from starloom.llm.documents import text_or_empty
from starloom.llm.sampling import shuffled_batches, sample_training_data
from starloom.llm.tasks import ship_library, slice_by_bytes

MIN_SCORE = 0.3

# Byte classes used for ratio features: uppercase letters, digits, newlines, punctuation, symbols and non-ASCII.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_SHORT_WORD_LENGTH = 3
_NUM_BINS = 12
# Indices below _RESERVED_FEATURES hold the structural statistics. Words and metadata are hashed into the rest.
_RESERVED_FEATURES = 256
_NUM_FEATURES = 2**18
_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.1
_REG_PARAM = 0.02


def _repetition_ratios(words: Tokens) -> list[np.ndarray]:
    """Return the fractions of each text's words that repeat the previous word, and that end a repeated bigram."""
    prev_codes = np.roll(words.codes, 1).astype(np.int64)
    prev_codes[words.bounds[words.bounds < len(prev_codes)]] = -1
    bigrams, _ = Tokens.of(
        pa.array((prev_codes << 32) | words.codes), words.bounds
    ).counted()
    n_words = np.diff(words.bounds)
    repeat_counts = [
        segment_sums(prev_codes == words.codes, words.bounds),
        n_words - np.diff(bigrams.bounds),
    ]
    return [count / n_words.clip(1) for count in repeat_counts]


def _composition_metrics(
    texts: pa.Array, words: Tokens, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute byte, word and line metrics, scaled to roughly [0, 1]. `words` holds each text's distinct words."""
    data, offsets = utf8_bytes(texts)
    byte_counts = [
        np.bincount(data[start:end], minlength=256) for start, end in pairwise(offsets)
    ]
    histograms = np.array(byte_counts, np.int64).reshape(-1, 256)
    byte_ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / np.diff(offsets).clip(1)
        for byte_class in _BYTE_CLASSES
    ]
    n_words = segment_sums(counts, words.bounds).clip(1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    lines, line_counts = split_lines(texts).counted()
    return [
        *np.sqrt(byte_ratios),
        np.log2(n_words) / 16,
        segment_sums(counts * word_lengths, words.bounds) / n_words / 16,
        segment_sums(counts * (word_lengths <= _SHORT_WORD_LENGTH), words.bounds)
        / n_words,
        np.diff(words.bounds) / n_words,
        np.sqrt(segment_sums(counts**2, words.bounds)) / n_words,
        segment_sums(line_counts - 1, lines.bounds)
        / segment_sums(line_counts, lines.bounds).clip(1),
    ]


def _structure_features(metrics: Sequence[np.ndarray]) -> SparseRows:
    """Encode each metric as both a continuous feature and a one-hot bin."""
    statistics = np.stack(metrics, axis=1).clip(0, 1)
    n_rows, n_statistics = statistics.shape
    base_indices = np.broadcast_to(
        np.arange(n_statistics) * (_NUM_BINS + 2), statistics.shape
    )
    features = np.hstack(
        [base_indices, base_indices + 1 + (statistics * _NUM_BINS).astype(int)]
    )
    values = np.hstack([statistics, np.full_like(statistics, n_statistics**-0.5)])
    return SparseRows(
        features.ravel(), values.ravel(), np.arange(n_rows + 1) * 2 * n_statistics
    )


def _hash_features(names: pa.Array) -> np.ndarray:
    return _RESERVED_FEATURES + (
        hash_texts(names) % (_NUM_FEATURES - _RESERVED_FEATURES)
    ).astype(np.int32)


def extract_features(texts: pa.Array, tags: pa.ListArray) -> SparseRows:
    """Extract word, structure and metadata features for each document. Word features are L2-normalised."""
    all_words = split_words(texts)
    words, counts = all_words.counted()
    term_freqs = (
        counts / segment_sums(counts, words.bounds)[parent_indices(words.bounds)]
    )
    tag_offsets = lengths_to_offsets(tags.value_lengths().to_numpy())
    return SparseRows.side_by_side(
        [
            SparseRows(
                _hash_features(words.vocabulary)[words.codes],
                np.sqrt(term_freqs),
                words.bounds,
            ),
            _structure_features(
                _composition_metrics(texts, words, counts)
                + _repetition_ratios(all_words)
            ),
            SparseRows(
                _hash_features(tags.flatten()),
                np.full(tag_offsets[-1], 0.25),
                tag_offsets,
            ),
        ]
    )


def _metadata_tags(metadata: Sequence[str]) -> Column:
    """Format metadata values as tags, with a space so that no tag equals a word. Null is its own category."""
    tags = (
        format_string(f"{index} %s", F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    )
    return array(*tags).cast("array<string>")


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with a bias and one row of `parameters` per feature: its weight, then its factors."""

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, plus the value-scaled parameters and their per-row sums for the gradient."""
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        row_sums = segment_sums(terms, rows.bounds)
        sum_of_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
        )
        logits = (
            self.bias
            + row_sums[:, 0]
            + ((row_sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, row_sums

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the gradient of the summed log loss for their parameters."""
        probabilities, terms, row_sums = self.forward(rows)
        row_indices = parent_indices(rows.bounds)
        grads = row_sums[row_indices] - terms
        grads[:, 0] = 1
        grads *= ((probabilities - labels)[row_indices] * rows.values)[:, None]
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(inverse, column) for column in grads.T], axis=1
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's label is 1. Broadcasts the fixed-size model."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.forward(
                    extract_features(texts[chunk], tags[chunk])
                )[0]
                for chunk in slice_by_bytes(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality(text_or_empty(), _metadata_tags(self.metadata))


def _run_adagrad(
    model: QualityModel,
    rows: SparseRows,
    labels: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with mini-batch AdaGrad. Accumulators start at 1 to limit one document's effect on rare words."""
    sum_squared_grads = np.ones_like(model.parameters)
    for batch in shuffled_batches(len(labels), _BATCH_SIZE, epochs, _MIN_STEPS, rng):
        active_features, grads = model.gradient(rows.take(batch), labels[batch])
        grads += _REG_PARAM * model.parameters[active_features]
        sum_squared_grads[active_features] += grads**2
        model.parameters[active_features] -= (
            _LEARNING_RATE * grads / np.sqrt(sum_squared_grads[active_features])
        )


def _build_examples(sample: pa.Table) -> tuple[list[SparseRows], np.ndarray]:
    """Return the features for each slice of the sample, and all labels. Neither keeps the texts in memory."""
    chunks = (
        batch[row_slice]
        for batch in sample.to_batches()
        for row_slice in slice_by_bytes(batch["text"])
    )
    return [extract_features(chunk["text"], chunk["tags"]) for chunk in chunks], sample[
        "label"
    ].to_numpy() > 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    rank: int = 8,
    epochs: int = 3,
    max_rows: int = 8000,
    max_bytes: int = 32 * 1024 * 1024,
    seed: int = 1,
) -> QualityModel:
    """Fit a model to `labels`, which has a `doc_id` and a `label` of 0 or 1. Null labels are ignored.

    Training uses a sample of at most `max_rows` labelled documents and `max_bytes` of text. `metadata` lists SQL
    expressions over `docs` to use as categorical features. If there are no labels, every score is 0.5.
    """
    inputs = docs.select(
        "doc_id", text_or_empty().alias("text"), _metadata_tags(metadata).alias("tags")
    )
    features, targets = _build_examples(
        sample_training_data(inputs, labels, max_rows, max_bytes)
    )
    bias = float(np.log((targets.sum() + 1) / ((~targets).sum() + 1)))
    model = QualityModel(
        bias, np.zeros((_NUM_FEATURES, 1 + rank), np.float32), tuple(metadata)
    )
    if len(targets):
        rng = np.random.default_rng(seed)
        model.parameters[:, 1:] = rng.normal(0, 0.01, (_NUM_FEATURES, rank))
        _run_adagrad(model, SparseRows.stacked(features), targets, epochs, rng)
    # Otherwise Arrow's allocator retains several times the sample size for the lifetime of the process.
    pa.default_memory_pool().release_unused()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the `doc_id` and `score` of every row, including duplicate rows, null ids and empty texts."""
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score(docs.sparkSession) >= min_score)
