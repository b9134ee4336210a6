"""Test the rebuilt tokenizer for parity with SentencePiece on full texts."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starloom.llm.piece_coding import PieceCodec, decode_pieces, encode_pieces
from starloom.llm.piece_model import PieceModel, PieceType
from starloom.llm.queries import read_documents, sentencepiece_ids
from starloom.llm.segments import SegmentEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    edge_case_rows,
    generate_text,
    make_text_df,
)

MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number, payload):
    return bytes([8 * field_number + 2, len(payload)]) + payload


def build_unigram_model(byte_fallback, normalizer_proto):
    """Build a serialized unigram model with synthetic scores."""
    rng = random.Random(6)
    vocab = {
        *"▁abcdefghijklmnopqrstuvwxyz<>014",
        *SYLLABLES["en"],
        *(f"▁{syllable}" for syllable in SYLLABLES["en"]),
    }
    pieces = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(token, -rng.uniform(2, 9), PieceType.NORMAL) for token in sorted(vocab)]
    entries = (
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, bytes([0x98, 0x02, byte_fallback]))
        + normalizer_proto
    )


def random_texts(count):
    rng = random.Random(7)
    fragments = [
        " ",
        " ",
        "    ",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "ß",
        "1",
        ".",
        "…",
        "😀",
        "漢",
        "ﬁ",
        "<s>",
        "▁",
    ]
    return [
        "".join(rng.choices(fragments, k=i % 40)) + generate_text(rng, i % 3)
        for i in range(count)
    ]


def to_token_id_lists(encoded):
    return [ids.tolist() for ids in np.split(encoded.ids, encoded.bounds[1:-1])]


@pytest.mark.parametrize(
    "kind", ["bpe", "unigram", "unigram with unknowns", "unigram with a character map"]
)
def test_encode_and_decode_match_sentencepiece(kind):
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    model_proto = {
        "bpe": Path(MODEL_PATH).read_bytes(),
        "unigram": build_unigram_model(True, encode_protobuf_field(3, b"")),
        "unigram with unknowns": build_unigram_model(
            False, encode_protobuf_field(3, bytes([0x18, 0, 0x20, 0]))
        ),
        "unigram with a character map": build_unigram_model(
            True, nfkc.serialized_model_proto()
        ),
    }[kind]
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto, verify=True)
    texts = [text[:500] for text in EDGE_CASE_TEXTS[1:]] + random_texts(600)
    encoded = codec.encode(pa.array(texts))
    assert to_token_id_lists(encoded) == reference.encode(texts)
    assert encoded.agrees.all()
    assert codec.decode(encoded.ids, encoded.bounds).to_pylist() == [
        reference.decode(ids) for ids in to_token_id_lists(encoded)
    ]


def test_segment_encoder_handles_full_cache_and_reports_mismatches():
    tokenizer = PieceModel.parse(Path(MODEL_PATH).read_bytes()).tokenizer()
    texts = random_texts(300)

    def encode_with_mismatches(segments):
        return [
            [] if "1" in segment else tokenizer.encode(segment).ids
            for segment in segments
        ]

    encoder = SegmentEncoder(tokenizer, b" ", encode_with_mismatches, memo_bytes=2000)
    for batch in (texts[start : start + 30] for start in range(0, 300, 30)):
        encoded = encoder.encode(pa.array(batch))
        assert to_token_id_lists(encoded) == [
            tokenizer.encode(text).ids for text in batch
        ]
        assert encoded.agrees.tolist() == ["1" not in text for text in batch]


def test_edge_case_rows_round_trip_unless_they_contain_whitespace_marker(spark):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    encoded_df = encode_pieces(make_text_df(spark, edge_case_rows()), MODEL_PATH)
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert encoded_df.collect() == [
        (doc_id, reference.encode(text), True, "▁" not in text) for doc_id, text in rows
    ]
    assert decode_pieces(encoded_df, MODEL_PATH).collect() == [
        (doc_id, text.replace("▁", " ")) for doc_id, text in rows
    ]


def test_decodes_edge_case_token_ids(spark):
    hello_ids = SentencePieceProcessor(model_file=MODEL_PATH).encode("hello")
    id_lists = [None, [], [1, *hello_ids, 2], [None, 99_999], [3 + 0xFF]]
    decoded_df = decode_pieces(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>"),
        MODEL_PATH,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "hello",
        " ⁇  ⁇ ",
        "�",
    ]


def test_corpus_token_ids_match_sentencepiece(spark, sample_data):
    rows = (
        sentencepiece_ids(spark, sample_data)
        .join(read_documents(spark, sample_data), "doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_file=MODEL_PATH
    ).encode([row.text for row in rows])
    assert rows and all(row.parity and row.round_trip for row in rows)


@pytest.mark.parametrize(
    "content", [b"", b"not a model", Path(MODEL_PATH).read_bytes()[:1001]], ids=len
)
def test_rejects_corrupt_model(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(content)
