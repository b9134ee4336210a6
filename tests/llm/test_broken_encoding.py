"""Tests that operators tolerate invalid UTF-8. The texts are deliberately corrupted, and the token is fake."""

import hashlib

import pytest

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.warc import read_warc, write_warc
from tests.llm.corpus import save_corpus

ENCODING_SAMPLES = [
    b"lone \xff byte",
    b"lone \xfe byte",
    b"cut \xf0\x9f short \xc3 token=made-up-value \xe2\x82",
    b"sound",
]


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    rows = [
        (doc_id, text.decode(errors="replace"), "en")
        for doc_id, text in enumerate(ENCODING_SAMPLES)
    ]
    return save_corpus(
        spark,
        tmp_path_factory.mktemp("repaired"),
        rows,
        [(i, i % 2) for i in range(len(rows))],
    )


@pytest.fixture(scope="module")
def broken(spark, repaired, tmp_path_factory):
    """Path to a copy of the `repaired` corpus that retains the original invalid bytes."""
    corpus_dir = tmp_path_factory.mktemp("broken")
    raw_df = spark.createDataFrame(
        list(enumerate(ENCODING_SAMPLES)), "doc_id long, raw binary"
    )
    docs_df = queries.read_documents(spark, repaired).join(raw_df, "doc_id")
    docs_df.selectExpr(
        "doc_id", "string(raw) AS text", "lang", "n_chars"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.read.parquet(f"{repaired}/labels.parquet").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.secret_spans,
        queries.rule_verdicts,
        queries.sentencepiece_ids,
        queries.predicted_languages,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.near_copies,
    ],
)
def test_invalid_bytes_are_read_as_replacement_character(
    spark, broken, repaired, query
):
    assert sorted(query(spark, broken).collect()) == sorted(
        query(spark, repaired).collect()
    )


def test_exact_dedup_compares_raw_bytes(spark, broken):
    expected = [
        (doc_id, doc_id, 1, True, hashlib.sha256(text).hexdigest())
        for doc_id, text in enumerate(ENCODING_SAMPLES)
    ]
    assert sorted(queries.exact_copies(spark, broken).collect()) == expected


def test_masks_secret_after_invalid_bytes(spark, broken):
    masked_df = corpus_pipeline.mask_secrets(
        spark, queries.read_documents(spark, broken), broken
    )
    expected = [
        *ENCODING_SAMPLES[:2],
        "cut \ufffd short \ufffd [REDACTED] \ufffd".encode(),
        ENCODING_SAMPLES[3],
    ]
    assert [
        text
        for [text] in masked_df.orderBy("doc_id").selectExpr("binary(text)").collect()
    ] == expected


def test_warc_round_trip_preserves_payload_bytes(spark, broken, tmp_path):
    pages_df = queries.read_documents(spark, broken).selectExpr(
        "doc_id AS page_id", "text AS url", "text AS html"
    )
    write_warc(pages_df, str(tmp_path))
    records = read_warc(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [record.payload for record in records] == ENCODING_SAMPLES
    assert records[0].url == "lone%20%EF%BF%BD%20byte"
