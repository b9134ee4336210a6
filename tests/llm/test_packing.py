"""Tests for sequence packing: chunks against full-text tokenization, and bin selection against a linear search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import OpenBins, assemble_sequences, tokenize_and_chunk, pack
from starloom.llm.queries import packed_pieces, read_documents
from starloom.llm.segments import resolve_tokenizer_path
from tests.llm.corpus import edge_case_rows, generate_text, make_text_df

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")


def reference_chunks(rows, capacity, tokenizer_path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def get_sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_best_fit_matches_linear_search(limit):
    rng, bins, bin_loads = random.Random(11), OpenBins(100, limit), []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        best_load = max((load for load in bin_loads if load + length <= 100), default=0)
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length < 100:
            bin_loads = [*sorted(bin_loads)[: limit - 1], best_load + length]
        assert bins.place(length)[1] == best_load
        assert bins.n_open == len(bin_loads)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "a",
        "'s",
        "'",
        "é",
        "1",
        ".",
        "漢",
        "<|endoftext|>",
    ]
    rows = edge_case_rows() + [
        (1000 + i, "".join(rng.choices(fragments, k=i % 60))) for i in range(600)
    ]
    chunks = tokenize_and_chunk(
        make_text_df(spark, rows), resolve_tokenizer_path(name), capacity=16
    ).collect()
    assert [tuple(chunk) for chunk in chunks] == list(
        reference_chunks(rows, 16, resolve_tokenizer_path(name))
    )


def test_packs_entire_corpus_with_high_utilization(spark, sample_data):
    chunks = packed_pieces(spark, sample_data).collect()
    expected = reference_chunks(
        read_documents(spark, sample_data).select("doc_id", "text").collect(), 2048
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and np.mean(lengths) >= 0.99 * 2048


def test_sharded_packing_is_independent_of_partitioning_and_assembles_into_sequences(
    spark,
):
    rng = random.Random(13)
    rows = edge_case_rows() + [
        (1000 + i, generate_text(rng, rng.randint(1, 40))) for i in range(500)
    ]
    chunks_df = tokenize_and_chunk(
        make_text_df(spark, rows), TOKENIZER_PATH, capacity=64
    )
    packed_df = pack(chunks_df, capacity=64, open_bins=8, shard_pieces=400)
    packed_chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in packed_chunks) == Counter(
        reference_chunks(rows, 64)
    )
    assert max(get_sequence_lengths(packed_chunks)) == 64
    assert set(
        pack(
            chunks_df.repartition(3), capacity=64, open_bins=8, shard_pieces=400
        ).collect()
    ) == set(packed_chunks)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in packed_chunks
    )
