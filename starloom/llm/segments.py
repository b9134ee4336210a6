"""Cached tokenisation whose cost scales with the number of distinct words in a corpus.

Most tokenizers never merge a word with the space that follows it. A text can therefore be split at those spaces, and
concatenating its segments' token ids gives exactly the ids of the text. Each distinct segment needs encoding only once.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    Tokens,
    binary_array,
    lengths_to_offsets,
    list_array,
    segment_sums,
    utf8_bytes,
)

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_BATCH_SEGMENTS = 4096


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode each text as token ids. Inside a Spark task, the thread count defaults to `spark.task.cpus`."""
    if task_context := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(task_context.cpus()))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def split_at_word_boundaries(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the segments with per-text offsets. A separator starts a segment only if it follows
    a known non-whitespace character: printable ASCII, or U+00C0 to U+07FF."""
    data, offsets = utf8_bytes(texts)
    positions = np.flatnonzero(data <= ord(" "))
    positions = positions[np.isin(data[positions], list(separators)) & (positions >= 2)]
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        positions[
            ((prev_byte > 0x20) & (prev_byte < 0x7F))
            | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
        ]
    ] = True
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )


@dataclass(frozen=True)
class EncodedBatch:
    """Token ids for a batch of texts. `agrees` flags the texts whose segments all match the reference encoder."""

    ids: np.ndarray
    bounds: np.ndarray
    agrees: np.ndarray


class SegmentEncoder:
    """A tokenizer with a size-bounded segment cache. If `separators` is empty, each text is a single segment."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        separators: bytes,
        reference_encoder: Callable[[list[str]], Sequence[list[int]]] | None = None,
        memo_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._tokenizer = tokenizer
        self._separators = separators
        self._second_opinion = reference_encoder
        self._memo_bytes = memo_bytes
        self._memo = self._entries(pa.array([], pa.large_binary()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        segments, offsets = split_at_word_boundaries(texts, self._separators)
        dict_encoded = Tokens.of(segments, offsets)
        cache_indices = self._find_or_add(dict_encoded.vocabulary)[dict_encoded.codes]
        ids = self._memo["ids"].take(cache_indices)
        n_mismatches = segment_sums(
            self._memo["is_disputed"].to_numpy(False)[cache_indices], offsets
        )
        self._forget_rare_entries(cache_indices)
        return EncodedBatch(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[offsets].astype(np.int64),
            n_mismatches == 0,
        )

    def _find_or_add(self, segments: pa.Array) -> np.ndarray:
        """Return each distinct segment's cache index, inserting misses. Hashes `segments`, the smaller side."""
        matches = pc.index_in(self._memo["segment"], segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(misses))
        entries = (
            self._entries(misses.slice(start, _BATCH_SEGMENTS))
            for start in range(0, len(misses), _BATCH_SEGMENTS)
        )
        self._memo = pa.concat_batches([self._memo, *entries])
        return cache_indices

    def _entries(self, segments: pa.Array) -> pa.RecordBatch:
        texts = segments.cast(pa.large_string()).to_numpy(False).tolist()
        ids = encode_batch(self._tokenizer, texts)
        is_mismatch = np.zeros(len(ids), bool)
        if self._second_opinion and texts:
            is_mismatch[:] = [
                actual != expected
                for actual, expected in zip(
                    ids, self._second_opinion(texts), strict=True
                )
            ]
        id_lists = list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.fromiter(map(len, ids), int)),
        )
        return pa.record_batch(
            {"segment": segments, "ids": id_lists, "is_disputed": is_mismatch}
        )

    def _forget_rare_entries(self, accessed_indices: np.ndarray) -> None:
        """When the cache is full, evict the least frequently used entries down to half capacity and decay counts."""
        access_counts = np.bincount(accessed_indices, minlength=len(self._memo))
        access_counts[: len(self._uses)] += self._uses
        if self._memo.nbytes > self._memo_bytes:
            sizes = (
                np.diff(utf8_bytes(self._memo["segment"])[1])
                + 4 * np.diff(self._memo["ids"].offsets)
                + 12
            )
            ranking = np.argsort(-access_counts, kind="stable")
            retained = ranking[np.cumsum(sizes[ranking]) <= self._memo_bytes // 2]
            self._memo, access_counts = (
                self._memo.take(retained),
                access_counts[retained] - access_counts[retained] // 8,
            )
        self._uses = access_counts
