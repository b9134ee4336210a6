"""Test the pipeline end to end on synthetic cases, and every query on an empty corpus."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.segments import resolve_tokenizer_path
from tests.llm.corpus import (
    fail_first_task_attempts,
    edge_case_rows,
    generate_text,
    save_corpus,
    make_text_df,
)


def test_pipeline_applies_every_stage_despite_task_failures(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(17)
    clean_docs = {i: generate_text(rng, 150) for i in range(60)}
    low_quality_docs = {
        i: generate_text(rng, 150).replace(" ", "$$$ ") for i in range(60, 90)
    }
    # The token is a fake credential.
    injected_docs = {
        100: clean_docs[0],
        101: clean_docs[1] + " and a bit",
        102: generate_text(rng, 150) + " token=made-up-value",
    }
    labels = [(i, int(i in clean_docs)) for i in range(10, 80)]
    corpus_dir = save_corpus(
        spark, tmp_path, (clean_docs | low_quality_docs | injected_docs).items(), labels
    )

    expected_docs = {
        **clean_docs,
        100: clean_docs[0],
        102: injected_docs[102].replace("token=made-up-value", "[REDACTED]"),
    }
    del expected_docs[0]
    expected_df = queries.build_packing_plan(make_text_df(spark, expected_docs.items()))
    fail_first_task_attempts(spark, monkeypatch)
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        expected_df.collect()
    )


def test_cli_writes_sequences_that_decode_to_cleaned_texts(spark, tmp_path):
    # The token is a fake credential.
    rows = [
        (1, "the same text"),
        (2, "the same text"),
        (3, "keep token=made-up-value out"),
    ]
    args = [save_corpus(spark, tmp_path, rows), f"{tmp_path}/sequences"]
    corpus_pipeline.main(args)
    [sequence] = spark.read.parquet(f"{tmp_path}/sequences").collect()
    ids_per_doc = np.split(
        np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
    )
    decoded = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    ).decode_batch([ids[:-1] for ids in ids_per_doc])
    assert dict(zip(sequence.doc_ids, decoded)) == {
        2: "the same text",
        3: "keep [REDACTED] out",
    }
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_columns_of_edge_case_documents(spark, tmp_path, name):
    corpus_dir = save_corpus(spark, tmp_path, edge_case_rows())
    docs_df = queries.read_documents(spark, corpus_dir).selectExpr(
        "*", "1 AS kept", "2 AS key", "3 AS score"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert (
        set(docs_df.filter("doc_id > 2").collect())
        < set(result_df.collect())
        <= set(docs_df.collect())
    )


def test_mask_secrets_recomputes_character_count(spark, tmp_path):
    # The token is a fake credential.
    corpus_dir = save_corpus(spark, tmp_path, [(1, "é token=made-up-value")])
    masked_df = corpus_pipeline.mask_secrets(
        spark, queries.read_documents(spark, corpus_dir), corpus_dir
    )
    assert masked_df.select("text", "n_chars").collect() == [("é [REDACTED]", 12)]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.secret_spans,
        queries.rule_verdicts,
        queries.sentencepiece_ids,
        queries.predicted_languages,
        queries.packed_pieces,
        queries.language_model_scores,
        queries.exact_copies,
        queries.near_copies,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, save_corpus(spark, tmp_path, [])).collect() == []
