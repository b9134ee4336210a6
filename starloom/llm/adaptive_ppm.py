"""Compute a text's code length under adaptive PPM (prediction by partial matching), learned from that text alone.

The model updates after each byte, so the result is the size a compressor would produce. It needs no training, and is
low for repetitive text and high for noise. Escapes and exclusion work as in `ppm`. The trie is not built incrementally:
each edge's visits are sorted by position and a binary search gives its count at any position, so coding is vectorized
over all bytes.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from starloom.llm.documents import select_texts
from starloom.llm.ppm import DIGIT_BITS, SYMBOLS, path_tokens
from starloom.llm.tasks import map_texts

_SLICE_BYTES = 128 * 1024


def _child_node_ids(nodes: np.ndarray, paths: np.ndarray, distance: int) -> np.ndarray:
    """Assign dense zero-based ids to (node, symbol) pairs, using the symbol `distance` before each path's last."""
    symbols = (paths >> (DIGIT_BITS * distance)) % (1 << DIGIT_BITS)
    return (
        pa.array((nodes << DIGIT_BITS) | symbols)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


class _Level:
    """Context statistics for one trie depth, as of the time each position is coded.

    For each position, `total` is the number of symbols seen so far in its context, `distinct` is the number of unique
    symbols among them, and `count` is the number of occurrences of the position's own symbol.
    """

    def __init__(self, contexts: np.ndarray, paths: np.ndarray):
        positions = np.arange(len(paths))
        self._edges = _child_node_ids(contexts, paths, 0)
        self._visits = np.sort(self._edges * len(positions) + positions)
        self._first_visit = lengths_to_offsets(np.bincount(self._edges))
        self.count = self._count_before(positions, positions)

        by_context = np.argsort(contexts, kind="stable")
        start = lengths_to_offsets(np.bincount(contexts))[contexts]
        rank = np.empty_like(positions)
        rank[by_context] = positions
        is_new = self.count[by_context] == 0
        n_new = lengths_to_offsets(is_new)
        self.total = rank - start
        self.distinct = n_new[rank] - n_new[start]
        self._new_places = by_context[is_new]
        self._first_new = n_new[start]

    def _count_before(
        self, edge_positions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Count how often the edges at `edge_positions` were visited before the corresponding `positions`."""
        edges = self._edges[edge_positions]
        return (
            np.searchsorted(self._visits, edges * len(self._edges) + positions)
            - self._first_visit[edges]
        )

    def excluded_from(self, lower_order: "_Level") -> np.ndarray:
        """For each position that escapes, sum the lower-order counts of the symbols already seen in this context."""
        excluded = np.zeros_like(self.count)
        positions = np.flatnonzero(self.count == 0)
        for i in range(self.distinct.max()):
            positions = positions[self.distinct[positions] > i]
            excluded[positions] += lower_order._count_before(
                self._new_places[self._first_new[positions] + i], positions
            )
        return excluded

    def bits(self, excluded: np.ndarray | int = 0) -> np.ndarray:
        """Return the code length of each symbol, or of the escape if it is unseen. Unseen contexts cost zero bits."""
        frequency = np.where(self.count > 0, self.count, self.distinct)
        return np.log2(
            (self.distinct + self.total - excluded).clip(1) / frequency.clip(1)
        )


def _code_lengths(paths: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the code length in bits of each block of paths, resetting the model for each block."""
    contexts = parent_indices(offsets)
    level = _Level(contexts, paths)
    bits = (level.count == 0) * np.log2(SYMBOLS - level.distinct)
    for distance in range(1, order + 1):
        contexts = _child_node_ids(contexts, paths, distance)
        higher_order = _Level(contexts, paths)
        bits += (higher_order.count == 0) * level.bits(
            higher_order.excluded_from(level)
        )
        level = higher_order
    return segment_sums(bits + level.bits(), offsets)


def score_adaptive_ppm(
    docs: DataFrame, order: int = 4, restart_symbols: int = 2**18
) -> DataFrame:
    """Return `doc_id`, `n_symbols`, `log10_probability` and the code length in `bits` per row, without a shuffle.

    The symbols are the text's bytes, with A to Z lowercased, plus an end marker, so an empty text has one symbol. Every
    symbol is coded. Counts reset after every `restart_symbols` symbols, as in a compressor that reaches its memory
    limit. Duplicate rows and rows with null ids each get their own result.
    """
    tokenize = path_tokens(order)

    def score_batch(batch: pa.RecordBatch) -> list:
        paths = tokenize(batch["text"])
        n_symbols = np.diff(paths.bounds)
        vocab = paths.vocabulary.to_numpy()
        n_blocks = -(-n_symbols // restart_symbols)
        starts = (
            np.repeat(paths.bounds[:-1], n_blocks)
            + concat_ranges(np.zeros_like(n_blocks), n_blocks) * restart_symbols
        )
        block_offsets = np.append(starts, len(paths.codes))
        first_blocks = np.flatnonzero(np.diff(starts // _SLICE_BYTES, prepend=-1))
        slices = (
            block_offsets[first : last + 1]
            for first, last in pairwise([*first_blocks, len(starts)])
        )
        lengths = [
            _code_lengths(
                vocab[paths.codes[offsets[0] : offsets[-1]]],
                offsets - offsets[0],
                order,
            )
            for offsets in slices
        ]
        bits = segment_sums(np.concatenate(lengths), lengths_to_offsets(n_blocks))
        return [batch["doc_id"], n_symbols, bits * -math.log10(2), bits]

    schema = "doc_id long, n_symbols long, log10_probability double, bits double"
    return map_texts(select_texts(docs), score_batch, schema, _SLICE_BYTES)
