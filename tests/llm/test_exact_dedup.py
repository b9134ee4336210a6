"""Tests for exact deduplication, using a group-by on the full text as the reference."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starloom.llm.queries import exact_copies
from starloom.operators import skew
from starloom.plans.catalog import equivalent_sql
from tests.llm.corpus import edge_case_rows, save_corpus, make_text_df
from tests.sql import assert_tables_equal


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    texts = [
        "p" * rng.choice([0, 300]) + "".join(rng.choices("abA ", k=rng.randint(0, 4)))
        for _ in range(400)
    ]
    return edge_case_rows() + list(
        enumerate(texts + ["a third of all rows"] * 200, 1000)
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_groups_match_brute_force_with_and_without_broadcasts(
    spark, rows, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in [*rows, (None, "x"), (3, "another text under a used id")]:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (i, keep_id, len(ids), i == keep_id, sha256(text.encode()).hexdigest())
            for i in ids
        )
    corpus_dir = save_corpus(
        spark, tmp_path, [*rows, (None, "x"), (3, "another text under a used id")]
    )
    assert Counter(exact_copies(spark, corpus_dir).collect()) == expected


def test_exact_copies_matches_equivalent_sql(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(equivalent_sql(exact_copies)).to_arrow_table()
    assert_tables_equal(exact_copies(spark, sample_data).toArrow(), expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    docs_df = make_text_df(spark, enumerate(["own length", "ab-1", "cd-1", "cd-2"]))
    assert {
        row.doc_id
        for row in find_exact_duplicates(docs_df, prefix_chars=2).collect()
        if row.sha256
    } == {2, 3}


def test_removes_duplicates_and_preserves_columns(spark, rows):
    last_id_by_text = {text or "": doc_id for doc_id, text in rows}
    expected_df = make_text_df(
        spark, [(doc_id, text) for text, doc_id in last_id_by_text.items()]
    )
    assert Counter(
        drop_exact_duplicates(make_text_df(spark, rows)).collect()
    ) == Counter(expected_df.collect())
