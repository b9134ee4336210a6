"""Ragged arrays stored as flat values plus offsets. Sequence `i` is `values[offsets[i]:offsets[i + 1]]`.

`Tokens` and `SparseRows` store their offsets in the `bounds` field.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of scalars or vectors. Empty sequences sum to zero."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(texts),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts: `codes` index into a `vocabulary` of distinct tokens."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> "Tokens":
        encoded = values.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, vocab_mask: np.ndarray) -> "Tokens":
        """Filter the tokens using a boolean mask over the vocabulary."""
        indices = np.flatnonzero(vocab_mask[self.codes])
        return Tokens(
            self.vocabulary, self.codes[indices], np.searchsorted(indices, self.bounds)
        )

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> "Tokens":
        """Extract spans of consecutive tokens, each as a separate sequence."""
        return Tokens(
            self.vocabulary,
            self.codes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def counted(self) -> tuple["Tokens", np.ndarray]:
        """Return each text's distinct tokens and their term frequencies."""
        pairs, counts = np.unique(
            (parent_indices(self.bounds) << 32) | self.codes, return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(self.bounds)) << 32)
        return Tokens(self.vocabulary, pairs & 0xFFFFFFFF, offsets), counts


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) layout."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Stack the parts vertically, concatenating their rows in order."""
        return cls(
            np.concatenate([part.features for part in parts], dtype=np.int32),
            np.concatenate([part.values for part in parts], dtype=np.float32),
            lengths_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
        )

    @classmethod
    def side_by_side(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate each row's features across all parts."""
        stacked = cls.stacked(parts)
        rows = stacked.take(
            np.arange(len(stacked.bounds) - 1).reshape(len(parts), -1).T.ravel()
        )
        return cls(rows.features, rows.values, rows.bounds[:: len(parts)])

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


def _drop_empty_tokens(token_lists: pa.ListArray) -> Tokens:
    values = token_lists.flatten()
    non_empty = pc.binary_length(values).to_numpy() > 0
    return Tokens.of(
        values.filter(non_empty),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> Tokens:
    """Split each text into words on ASCII whitespace."""
    return _drop_empty_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split each text into non-empty lines."""
    return _drop_empty_tokens(pc.split_pattern(texts, "\n"))
