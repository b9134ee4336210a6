"""Test quality rule counts against a pure Python reference, and the pass/fail results of the thresholds."""

import random
import re
from collections import Counter

from starloom.llm.quality_rules import Threshold, apply_thresholds
from starloom.llm.queries import rule_verdicts
from tests.llm.corpus import edge_case_rows, generate_text, save_corpus, make_text_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    has_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        has_failed,
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["a", "a ", "b ", "b ", "é#", "<c> ", "\n", "\n", "\t", "\r"]
    rows = edge_case_rows() + [
        (1000 + i, "".join(rng.choices(fragments, k=i))) for i in range(250)
    ]
    results = rule_verdicts(spark, save_corpus(spark, tmp_path, rows)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (i, *reference_quality_counts(text or "")) for i, text in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_each_rule_flags_only_violating_text(spark):
    rng = random.Random(4)
    lines = [f"The {' '.join(generate_text(rng, 12).split())}" for _ in range(10)]
    expected = {
        "\n".join(lines): [],
        lines[0]: ["too_short"],
        " ".join(lines * 2): ["repeated_phrases"],
        " ".join(line + "x" * 100 for line in lines): ["odd_word_length"],
        " ### ".join(lines): ["many_symbols"],
        generate_text(rng, 100, "ru"): ["few_stop_words"],
        "\nmenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
    }
    results = apply_thresholds(make_text_df(spark, enumerate(expected))).collect()
    assert [(row.broken_rules, row.kept) for row in results] == [
        (failed_rules, not failed_rules) for failed_rules in expected.values()
    ]


def test_custom_thresholds_are_inclusive_and_pass_on_zero_denominator(spark):
    docs_df = make_text_df(spark, enumerate([None, "a# b", "a# b#"]))
    rules = [Threshold("symbols", "n_symbols", per="n_words", high=0.5)]
    assert [row.kept for row in apply_thresholds(docs_df, rules).collect()] == [
        True,
        True,
        False,
    ]
    assert all(row.kept for row in apply_thresholds(docs_df, []).collect())


def test_plan_computes_metrics_once_without_shuffle_or_python_udf(
    spark, sample_data, capsys
):
    rule_verdicts(spark, sample_data).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
