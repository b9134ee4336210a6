"""Tests for prediction by partial matching (PPM) and the unigram baseline.

PPM is checked against a reference implementation with explicit exclusion, and the unigram model against its formula.
"""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from starloom.llm.adaptive_ppm import score_adaptive_ppm
from starloom.llm.ppm import MAX_ORDER, score_ppm, train_ppm
from starloom.llm.queries import language_model_scores
from starloom.llm.unigram import score_unigram, train_unigram
from tests.llm.corpus import edge_case_rows, generate_text, save_corpus, make_text_df

END_SYMBOL = 256


def extract_ngrams(text, order):
    symbols = [END_SYMBOL] * order + list((text or "").encode().lower()) + [END_SYMBOL]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def count_ngrams(text, order):
    return Counter(extract_ngrams(text, order))


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for (context, symbol), count in count_ngrams(text, order).items():
                self.learn(context, symbol, count)

    def learn(self, context, symbol, count=1):
        for start in range(self.order + 1):
            self.seen[context[start:]][symbol] += count

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for counts in filter(
            None, (self.seen[context[start:]] for start in range(self.order + 1))
        ):
            total = len(counts) + sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (END_SYMBOL + 1 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in count_ngrams(text, self.order).items()
        )


def adaptive_code_length(text, order, restart_interval):
    bits = 0
    for i, ngram in enumerate(extract_ngrams(text, order)):
        if i % restart_interval == 0:
            model = ReferencePpm([], order)
        bits -= math.log2(model.probability(*ngram))
        model.learn(*ngram)
    return bits


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_SYMBOL]


def expected_unigram_result(text, counts):
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / total) for token in tokenize(text))
    return (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        pytest.approx(score),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    return edge_case_rows() + [
        (1000 + i, generate_text(rng, 30, rng.choice(["en", "de"])).title())
        for i in range(60)
    ]


def test_reference_ppm_probabilities_sum_to_one(rows):
    model = ReferencePpm([text for _, text in rows], 2)
    for context in (tuple(b"th"), tuple(b"qh"), tuple(b"~~"), (END_SYMBOL, END_SYMBOL)):
        assert sum(
            model.probability(context, symbol) for symbol in range(END_SYMBOL + 1)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, max_common", [(0, 5), (2, 0), (MAX_ORDER, 300)])
def test_ppm_scores_match_reference_for_any_broadcast_limit(
    spark, rows, order, max_common
):
    reference = ReferencePpm([text for _, text in rows[30:]], order)
    model = train_ppm(make_text_df(spark, rows[30:]), order)
    scores = score_ppm(make_text_df(spark, rows), model, max_common).collect()
    assert len(scores) == len(set(rows))
    for row in scores:
        assert row.log10_probability == pytest.approx(
            reference.score(dict(rows)[row.doc_id])
        )
        assert row.bits == pytest.approx(-row.log10_probability / math.log10(2))


@pytest.mark.parametrize("order, restart", [(0, 50), (2, 1000), (MAX_ORDER, 2**18)])
def test_adaptive_ppm_code_lengths_match_reference(spark, rows, order, restart):
    scores = score_adaptive_ppm(make_text_df(spark, rows), order, restart).collect()
    for row, (doc_id, text) in zip(scores, rows, strict=True):
        assert (row.doc_id, row.n_symbols) == (doc_id, len((text or "").encode()) + 1)
        assert row.bits == pytest.approx(adaptive_code_length(text, order, restart))
        assert row.log10_probability == pytest.approx(-row.bits * math.log10(2))


def test_unigram_scores_rare_words_via_join(spark, rows):
    counts = Counter(token for _, text in rows[8:] for token in tokenize(text))
    scores = score_unigram(
        make_text_df(spark, rows),
        train_unigram(make_text_df(spark, rows[8:])),
        max_common=10,
    ).collect()
    assert {row.doc_id: row[2:] for row in scores} == {
        doc_id: expected_unigram_result(text, counts) for doc_id, text in rows
    }


def test_both_models_exclude_held_out_rows_from_training(spark, rows, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    reference = ReferencePpm(train_texts, 4)
    scores = language_model_scores(spark, save_corpus(spark, tmp_path, rows)).collect()
    assert (
        len(scores) == len(set(rows))
        and {row.doc_id for row in scores if row.held_out} == held_out_ids
    )
    for row in scores:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_result(
            dict(rows)[row.doc_id], counts
        )
        assert row.train_tokens == counts.total()
        assert row.score == pytest.approx(reference.score(dict(rows)[row.doc_id]))


def test_models_handle_empty_corpus(spark):
    empty_df = make_text_df(spark, [])
    docs_df = make_text_df(spark, [(1, "ab")])
    assert score_ppm(docs_df, train_ppm(empty_df)).first().bits == pytest.approx(
        3 * math.log2(257)
    )
    assert score_unigram(docs_df, train_unigram(empty_df)).first()[
        2:
    ] == expected_unigram_result("ab", Counter())
    assert score_adaptive_ppm(empty_df).isEmpty()
