"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language Modeling" (ICML
2024). The algorithm is BBF from Csirik and Johnson, "Bounded Space On-Line Bin Packing" (Algorithmica, 2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from starloom.llm.documents import select_texts
from starloom.llm.segments import SegmentEncoder
from starloom.llm.tasks import map_texts, ship_library
from starloom.sources.folders import stage

MAX_SEQUENCE_LENGTH = 2048
_TOKEN_ID_DTYPE = np.dtype("<u4")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> SegmentEncoder:
    """Build an encoder: per word for plain byte-level tokenizers, which split before whitespace, otherwise per text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_independent_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )
    return SegmentEncoder(tokenizer, b" \n" if has_independent_words else b"")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into chunks of at most `capacity` tokens.

    Only a document's first chunk can be shorter than `capacity`. Each chunk has a `doc_id`, a zero-based `piece` index,
    a `start` offset in the document, a `length`, and `ids` as little-endian unsigned 32-bit integers. An empty text
    yields just `eos_id`. Repeated rows and null ids each produce their own chunks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> list:
        encoded = _encoder(definition.value).encode(batch["text"])
        ids = np.insert(encoded.ids, encoded.bounds[1:], eos_id).astype(_TOKEN_ID_DTYPE)
        n_extra, remainder = np.divmod(np.diff(encoded.bounds), capacity)
        doc_index = parent_indices(lengths_to_offsets(n_extra + 1))
        chunk_index = concat_ranges(np.zeros_like(n_extra), n_extra + 1)
        length = np.where(chunk_index == 0, remainder[doc_index] + 1, capacity)
        start = remainder[doc_index] + 1 + chunk_index * capacity - length
        token_bytes = binary_array(
            ids.view(np.uint8), lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
        )
        return [
            batch["doc_id"].take(doc_index),
            chunk_index,
            start,
            length,
            token_bytes,
        ]

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class OpenBins:
    """A best-fit bin packer that keeps at most `limit` bins open.

    Bit f of a bitmask is set if some bin has f free slots, so finding the best fit takes two bit operations.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.n_open = 0
        self.n_started = 0
        self._free_sizes = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and the item's offset.

        If no bin fits, open a new one, closing the fullest bin if the limit would be exceeded.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into sequences of {self.capacity}"
            )
        if fit_mask := self._free_sizes >> length << length:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            bin_id, free = self.n_started, self.capacity
            self.n_started += 1
        if free > length:
            if self.n_open == self.limit:
                self._take_fullest(self._free_sizes)
            self._bins_with[free - length].append(bin_id)
            self._free_sizes |= 1 << (free - length)
            self.n_open += 1
        return bin_id, self.capacity - free

    def _take_fullest(self, free_mask: int) -> tuple[int, int]:
        free = (free_mask & -free_mask).bit_length() - 1
        bin_id = self._bins_with[free].pop()
        if not self._bins_with[free]:
            self._free_sizes ^= 1 << free
        self.n_open -= 1
        return bin_id, free


def _rebatch(
    batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into fixed-size batches so that packing does not depend on Arrow settings."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def pack(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    open_bins: int = 4096,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, filling every sequence contiguously from 0.

    The input needs a `length` column; other columns are preserved. Chunks are hash-partitioned into shards of about
    `shard_pieces` rows. Each shard is packed independently in batches of `open_bins` chunks, longest first within a
    batch. The order depends only on the row values, so task retries produce the same packing.
    """
    ship_library(chunks.sparkSession)
    chunks = stage(chunks.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    row_hash = xxhash64(*chunks.columns)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        shard_id = TaskContext.get().partitionId()
        for batch in _rebatch(open_bins, batches):
            batch = batch.sort_by([("length", "descending")])
            bin_ids, offsets = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()]
            ).T
            batch = batch.append_column(
                "sequence_id", pa.array(bin_ids * n_shards + shard_id)
            )
            yield batch.append_column("offset", pa.array(offsets))

    shards = chunks.repartitionById(n_shards, pmod(row_hash, lit(n_shards)).cast("int"))
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return shards.sortWithinPartitions(row_hash, "length").mapInArrow(
        pack_shard, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id`, and list its chunks' `doc_ids` and `lengths` for attention masking."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.length AS lengths"),
    )
