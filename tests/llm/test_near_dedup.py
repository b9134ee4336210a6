"""Tests for near deduplication: MinHash against exact Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.bag_minhash import Bags, compute_signatures
from starloom.llm.near_dedup import (
    MIN_WEIGHT,
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import edge_case_rows, generate_text, make_text_df


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_classes(rows):
    shingles, clusters = {doc_id: bag(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(shingles, 2):
        overlap = (shingles[a] & shingles[b]).total()
        if 5 * overlap >= 4 * (shingles[a].total() + shingles[b].total() - overlap):
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Documents covering near-threshold similarity, transitive matches, shared passages and repeated shingles.

    The repeated-shingle documents differ only in their shingle counts.
    """
    rng = random.Random(16)
    original = generate_text(rng, 120)
    shared_passage = generate_text(rng, 80)
    repeated_phrase = generate_text(rng, 10) + " "
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(70)),
        *(
            f"{shared_passage} {generate_text(rng, rng.randint(5, 60))}"
            for _ in range(50)
        ),
        *(repeated_phrase * n_repeats for n_repeats in (2, 10, 11, 20)),
        *(" ".join("abcdefghi"[:length]) for length in (7, 8, 9)),
        *(generate_text(rng, 50) for _ in range(20)),
        *edit_chain,
        *[edit_chain[3].upper()] * 10,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(
    "left, right",
    [([1] * 40, [1] * 30), ([1, 2, 3, 50], [3, 2, 1, 35]), ([1000], [700])],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    texts = [
        "".join(f"w{word} " * count for word, count in enumerate(counts))
        for counts in (left, right)
    ]
    overlap = sum(map(min, left, right))
    left_signature, right_signature = compute_signatures(
        Bags.of(pa.array(texts), shingle_words=1), n_slots=20_000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        overlap / (sum(left) + sum(right) - overlap), abs=0.012
    )


def test_signatures_are_independent_of_batching(rows):
    texts = pa.array([text or "" for _, text in edge_case_rows() + rows[:30]])
    unbatched_signatures = [
        compute_signatures(Bags.of(texts[i : i + 1], 5), 64) for i in range(len(texts))
    ]
    assert np.array_equal(
        np.vstack(unbatched_signatures), compute_signatures(Bags.of(texts, 5), 64)
    )


@pytest.mark.parametrize("block_documents", [500, 4])
def test_clusters_match_brute_force_for_any_block_size(spark, rows, block_documents):
    config = NearDedupConfig(block_shingles=block_documents * MIN_WEIGHT)
    clusters = cluster_near_duplicates(make_text_df(spark, rows), config).collect()
    assert sorted(clusters) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_classes(rows).items()
    ]


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(800_000)]
    texts = [words, words[:750_000], words[:650_000] + ["changed"] * 150_000]
    clusters = cluster_near_duplicates(
        make_text_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert sorted(clusters) == [(0, 0, True), (1, 0, False), (2, 2, True)]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_text_df(
        spark,
        [*edge_case_rows(), (200, "X"), (201, "again and " * 29_000), (None, "x")],
    )
    expected_rows = [
        row for row in dict.fromkeys(edge_case_rows()) if row[0] not in (1, 2)
    ] + [(None, "x")]
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        make_text_df(spark, expected_rows).collect()
    )
