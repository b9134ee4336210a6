"""Language identification with mean-pooled hashed subword embeddings, a softmax classifier and calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017).
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    SparseRows,
    Tokens,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    segment_sums,
    utf8_bytes,
)
from starloom.llm.documents import select_texts
from starloom.llm.sampling import shuffled_batches, sample_training_data
from starloom.llm.tasks import map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_SLICE_BYTES = 512 * 1024
# Train on each full text plus excerpts with these word counts, so the model also handles short texts.
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
_BATCH_SIZE = 32
_EPOCHS = 3
_MIN_STEPS = 600
_LEARNING_RATE = 0.5
_CALIBRATION_SHARE = 8


def _tokenize_words(texts: pa.Array) -> Tokens:
    """Split into lowercase, space-padded words, replacing non-letters with spaces and dropping words with no letters."""
    words = split_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_trim(cleaned, " ").cast(pa.string()), " ", ""
    )
    return replace(words, vocabulary=padded).only(
        pc.match_substring_regex(padded, r"\pL").to_numpy(False)
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams (n = 1 to 4) and return the bucket ids and per-word offsets."""
    code_points = np.frombuffer(
        utf8_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((len(code_points), _MAX_SUBWORD_LENGTH), np.int32)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + np.roll(code_points, -shift)) * GOLDEN_GAMMA
        buckets[:, shift] = hashes >> np.uint64(64 - _BUCKET_BITS)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    within_word = np.arange(_MAX_SUBWORD_LENGTH) < remaining[:, None]
    return (
        buckets[within_word],
        lengths_to_offsets(remaining.clip(max=_MAX_SUBWORD_LENGTH))[offsets],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. `embeddings` has shape (dimensions, buckets); `output` projects to `languages`.

    The logits of a text with n words are scaled by `sharpness * n ** growth`, since longer texts give more evidence. A
    prediction is rejected if its calibrated probability is below `min_confidence`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_confidence: float = 0.0

    @cached_property
    def _reduced(self) -> tuple[np.ndarray, np.ndarray]:
        """Equivalent weights, reduced by QR decomposition to at most one dimension per language."""
        basis, output = np.linalg.qr(self.output)
        return basis.T @ self.embeddings, output

    def logits(self, words: Tokens) -> np.ndarray:
        """Compute logits, embedding each distinct word once. Summing one dimension at a time keeps long texts cheap."""
        (embeddings, output), (buckets, offsets) = self._reduced, _hash_subwords(
            words.vocabulary
        )
        totals = [
            segment_sums(
                segment_sums(row.take(buckets), offsets).take(words.codes), words.bounds
            )
            for row in embeddings
        ]
        n_subwords = segment_sums(np.diff(offsets)[words.codes], words.bounds)
        return np.stack(totals, axis=1) / n_subwords.clip(1)[:, None] @ output

    def probabilities(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * n_words.clip(1)[:, None] ** self.growth
        )


@dataclass(frozen=True)
class _Examples:
    """Word sequences, each labelled with a language index."""

    words: Tokens
    language: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, label_ids: np.ndarray, rng: np.random.Generator
    ) -> "_Examples":
        """Build examples from each text with at least one word, plus a random excerpt of each shorter size."""
        words = _tokenize_words(texts)
        n_words = np.diff(words.bounds)[:, None]
        lengths = np.hstack(
            [n_words, np.where(n_words > _EXCERPT_WORDS, _EXCERPT_WORDS, 0)]
        )
        starts = words.bounds[:-1, None] + rng.integers(n_words - lengths + 1)
        return cls(
            words.runs(starts[lengths > 0], lengths[lengths > 0]),
            label_ids[np.nonzero(lengths)[0]],
        )

    def subword_shares(self) -> SparseRows:
        """Return the relative frequency of each subword bucket in each example."""
        parts = []
        for start in range(0, len(self.language), _BATCH_SIZE):
            offsets = self.words.bounds[start : start + _BATCH_SIZE + 1]
            buckets, subword_offsets = _hash_subwords(
                self.words.vocabulary.take(self.words.codes[offsets[0] : offsets[-1]])
            )
            distinct, counts = Tokens.of(
                pa.array(buckets), subword_offsets[offsets - offsets[0]]
            ).counted()
            frequencies = (
                counts
                / segment_sums(counts, distinct.bounds)[parent_indices(distinct.bounds)]
            )
            features = distinct.vocabulary.to_numpy()[distinct.codes]
            parts.append(
                SparseRows(features, frequencies.astype(np.float32), distinct.bounds)
            )
        return SparseRows.stacked(parts)


def _run_sgd(
    model: LanguageModel, examples: _Examples, rng: np.random.Generator
) -> None:
    """Train the model in place with SGD on the log loss, decaying the learning rate linearly to zero."""
    features = examples.subword_shares()
    batches = shuffled_batches(
        len(examples.language), _BATCH_SIZE, _EPOCHS, _MIN_STEPS, rng
    )
    for step, rows in enumerate(batches):
        batch = features.take(rows)
        active_buckets, columns = np.unique(batch.features, return_inverse=True)
        frequencies = np.zeros((len(rows), len(active_buckets)), np.float32)
        frequencies[parent_indices(batch.bounds), columns] = batch.values

        pooled = np.einsum(
            "rb,db->rd", frequencies, model.embeddings[:, active_buckets]
        )
        errors = _softmax(pooled @ model.output)
        errors[np.arange(len(rows)), examples.language[rows]] -= 1
        errors *= _LEARNING_RATE * (1 - step / len(batches))
        model.embeddings[:, active_buckets] -= np.einsum(
            "dr,rb->db", model.output @ errors.T, frequencies
        )
        model.output[:] -= pooled.T @ errors / len(rows)


def _calibrate(
    model: LanguageModel, examples: _Examples, precision: float
) -> LanguageModel:
    """Fit the logit scale on held-out examples and pick the lowest confidence threshold that meets `precision`."""
    logits = model.logits(examples.words)
    n_words = np.diff(examples.words.bounds)

    def brier_loss(candidate: LanguageModel) -> float:
        """Return the Brier score, which is robust to the occasional excerpt whose language differs from its label."""
        probabilities = candidate.probabilities(logits, n_words)
        return (probabilities**2).sum() - 2 * probabilities[
            np.arange(len(logits)), examples.language
        ].sum()

    param_grid = product(2 ** np.linspace(-3, 3, 13), (0, 0.125, 0.25, 0.5, 0.75))
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=brier_loss,
    )
    confidence = model.probabilities(logits, n_words).max(axis=1)
    ranking = np.argsort(-confidence, kind="stable")
    is_correct = logits.argmax(axis=1) == examples.language
    valid_thresholds = confidence[ranking][
        np.cumsum(is_correct[ranking] - precision) >= 0
    ]
    return replace(
        model,
        min_confidence=float(np.clip(valid_thresholds.min(initial=1), 0.5, precision)),
    )


def _fit(
    texts: pa.Array, labels: np.ndarray, dimensions: int, precision: float, seed: int
) -> LanguageModel:
    rng = np.random.default_rng(seed)
    languages, label_ids, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    embeddings = (
        rng.random((dimensions, 2**_BUCKET_BITS), np.float32) - 0.5
    ) / dimensions
    output = rng.standard_normal((dimensions, max(1, len(languages))), np.float32)
    model = LanguageModel(tuple(languages) or (UNDETERMINED,), embeddings, output)

    rank_in_language = np.empty_like(label_ids)
    rank_in_language[np.argsort(label_ids, kind="stable")] = concat_ranges(
        np.ones_like(counts), counts
    )
    is_holdout = rank_in_language % _CALIBRATION_SHARE == 0
    training, holdout = (
        _Examples.of(texts.filter(mask), label_ids[mask], rng)
        for mask in (~is_holdout, is_holdout)
    )
    if len(training.language):
        _run_sgd(model, training, rng)
    return _calibrate(model, holdout, precision) if len(holdout.language) else model


def train_language_model(
    docs: DataFrame,
    *,
    dimensions: int = 16,
    precision: float = 0.95,
    max_rows: int = 4000,
    max_bytes: int = 6 * 1024 * 1024,
    seed: int = 1,
) -> LanguageModel:
    """Train a model on the rows that have both `text` and `lang`. If there are none, it always predicts "und".

    Training uses a sample of at most `max_rows` documents and `max_bytes` of text, balanced across all languages,
    including rare ones. One in eight documents is held out to calibrate the probabilities and to choose the confidence
    threshold at which accepted predictions reach the target `precision`. The threshold is clipped to [0.5, `precision`].
    """
    labels = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(lang AS string) AS label"
    ).dropna()
    label_counts = labels.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    downsample_factor = (
        create_map(*map(lit, chain.from_iterable(label_counts)))[col("label")]
        if label_counts
        else 1.0
    )
    sample = sample_training_data(
        select_texts(docs), labels, max_rows, max_bytes, downsample_factor
    )
    return _fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        dimensions,
        precision,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `best_guess`, `confidence` and `language`.

    `language` is `best_guess`, or "und" if the confidence is below the model's threshold. A text with no letters gets
    "und" in both columns and confidence 0. Repeated rows and null ids each get a result, and ties go to the language
    that sorts first. The model has a fixed size and is broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> list:
        model = broadcast_model.value
        words = _tokenize_words(batch["text"])
        n_words = np.diff(words.bounds)
        probabilities = model.probabilities(model.logits(words), n_words)
        predicted = np.where(
            n_words > 0,
            np.array(model.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        confidence = np.where(predicted == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return [
            batch["doc_id"],
            predicted,
            confidence,
            np.where(confidence < model.min_confidence, UNDETERMINED, predicted),
        ]

    schema = "doc_id long, best_guess string, confidence double, language string"
    return map_texts(select_texts(docs), predict_batch, schema, _SLICE_BYTES)
