"""Test the secret scanner against a brute-force reference. All credentials and addresses here are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
import regex

from starloom.llm.queries import secret_spans
from starloom.llm.secret_scan import (
    SECRET,
    STRONG_DETECTORS,
    WEAK_DETECTORS,
    find_secrets,
    redact,
)
from tests.llm.corpus import edge_case_rows, save_corpus, make_text_df

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "Made/Up+" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY_ID,
        "AKIASHORT",
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:23],
        f'Token = "{FAKE_HEX_TOKEN}"',
        "API_KEY:abcdef",
        "secret:token: abcdefgh",
    ),
    *(
        "password=abc",
        "user=ann",
        "host: db.example.com",
        "192.0.2.7:5432",
        "db://ann:made-up@db.example.com/x",
    ),
    *(
        "ſecret=abcdefgh",
        "😀 é",
        "words between " * 4,
        "\n\n",
        "\n",
        " ",
        " ",
        " ",
        " ",
    ),
]


def random_rows(count):
    rng = random.Random(2)
    return [
        (1000 + i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))))
        for i in range(count)
    ]


def reference_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", match)
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ),
        *(
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def find_spans_by_proximity(text, max_distance):
    candidates = [
        (detector, *match.span())
        for detector in STRONG_DETECTORS + WEAK_DETECTORS
        for match in regex.finditer(detector.pattern, text, regex.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]

    def are_linked(left, right):
        is_close = 0 <= right[1] - left[2] <= max_distance and not re.search(
            r"\n *\n", text[left[2] : right[1]]
        )
        return is_close and (left[0].role == SECRET) != (right[0].role == SECRET)

    confirmed = (
        a
        for a in candidates
        if not a[0].weak
        or any(are_linked(a, b) or are_linked(b, a) for b in candidates)
    )
    return {(detector.kind, start, end) for detector, start, end in confirmed}


def test_strong_spans_match_brute_force(spark, tmp_path):
    rows = edge_case_rows() + random_rows(200) + [(5000, f"{FAKE_HEX_TOKEN} " * 5000)]
    results = secret_spans(spark, save_corpus(spark, tmp_path, rows)).collect()
    assert len(results) == len(set(rows))
    for row in results:
        spans = reference_secret_spans(dict(rows)[row.doc_id] or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == formatted_spans


@pytest.mark.parametrize("reach", [3, 60])
def test_interval_join_matches_brute_force(spark, reach):
    texts_by_id = dict(random_rows(300))
    for row in find_secrets(
        make_text_df(spark, texts_by_id.items()), reach=reach
    ).collect():
        assert {
            (span.kind, span.start, span.end) for span in row.spans
        } == find_spans_by_proximity(texts_by_id[row.doc_id], reach)


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        FAKE_SECRET_KEY: [],
        "user=ann at 192.0.2.7": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
        "user=ann\npwd=abc\nhost=db.example.com": ["user", "pass", "host"],
        "db://ann:made-up@db.example.com/x": ["userinfo", "url"],
    }
    results = (
        find_secrets(make_text_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in results] == list(
        expected.values()
    )


def test_redact_masks_overlapping_spans_once_and_preserves_other_text(spark):
    raw_text, masked_text = (
        f'😀 token="{FAKE_HEX_TOKEN}" and {FAKE_ACCESS_KEY_ID}',
        '😀 #" and #',
    )
    docs_df = make_text_df(
        spark,
        [
            *edge_case_rows(),
            (200, raw_text),
            (200, raw_text),
            (200, "clean"),
            (None, f"{FAKE_HEX_TOKEN}!"),
        ],
    )
    expected_df = make_text_df(
        spark,
        [
            *edge_case_rows(),
            (200, masked_text),
            (200, masked_text),
            (200, "clean"),
            (None, "#!"),
        ],
    )
    redacted_df = redact(docs_df, find_secrets(docs_df), mask="#")
    assert redacted_df.columns == docs_df.columns
    assert sorted(redacted_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_redact_masks_every_secret_in_very_long_text(spark):
    docs_df = make_text_df(spark, [(1, f"\ufeffé😀\n{FAKE_HEX_TOKEN}" * 100_000)])
    [masked_text] = (
        redact(docs_df, find_secrets(docs_df), mask="#").select("text").first()
    )
    assert Counter(masked_text.split("#")) == {"\ufeffé😀\n": 100_000, "": 1}
