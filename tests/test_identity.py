"""Tests for connected components and near-duplicate detection against brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from starloom.operators import similarity
from starloom.operators.components import component_roots
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.analytics.queries import near_duplicate_accounts
from starloom.reports.identity import (
    min_users_by_contact,
    cluster_linked_accounts,
    user_contacts,
)
from starloom.sources.folders import Scratch
from tests.feed import bag, make_df, make_message, messages, record
from tests.sql import fetch_sql_rows


def edit_distance(first, second):
    prev_row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        row = [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def brute_force_similar_pairs(items):
    blocks = defaultdict(list)
    for item_id, block, text in sorted(items):
        blocks[block].append((item_id, text))
    pairs = (
        pair
        for members in blocks.values()
        for pair in itertools.combinations(members, 2)
    )
    scored_pairs = (
        (a, b, edit_distance(text_a, text_b)) for (a, text_a), (b, text_b) in pairs
    )
    return Counter(pair for pair in scored_pairs if pair[2] <= 2)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    star_edges = [(399, leaf) for leaf in range(100, 399)]
    random_edges = [rng.sample(range(400, 700), 2) for _ in range(200)]
    edges = [
        {"high": max(edge), "low": min(edge)}
        for edge in chain_edges + star_edges + random_edges
    ]

    components = {node: {node} for node in range(700)}
    for edge in edges:
        merged = components[edge["high"]] | components[edge["low"]]
        components |= dict.fromkeys(merged, merged)
    with Scratch(spark) as scratch:
        roots = component_roots(
            make_df(spark, edges, {"high": "int", "low": "int"}), scratch
        )
        assert bag(roots) == Counter(
            (node, min(group))
            for node, group in components.items()
            if node != min(group)
        )


def test_accounts_link_on_phone_or_email_but_not_across_contact_types(spark):
    records = [
        record(1, phone=" 1 "),
        record(2, phone="1", email="Shared@example.com"),
        record(3, email="shared@example.com "),
        record(3, phone="3"),
        record(4, phone="3"),
        record(5, phone="shared@example.com", cell="1", email="no-at"),
        record(6, phone=" ", email="no-at"),
        record(7, phone="", email=None),
    ]
    clusters = cluster_linked_accounts(
        messages(spark, *(make_message(n, value) for n, value in enumerate(records)))
    )
    assert bag(clusters, "cluster_id", "cluster_size") == {
        ("u1", 4): 4,
        ("u5", 1): 1,
        ("u6", 1): 1,
        ("u7", 1): 1,
    }


@pytest.mark.parametrize("crowd", [1, 8, 1000])
def test_similar_pairs_are_exactly_those_within_two_edits(
    cluster_like, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def random_string(alphabet, length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    large_block = [("crowded", random_string("ab", 7)) for _ in range(150)]
    base_strings = [random_string("abcdefgh ", 20) for _ in range(600)] + [
        random_string("xyz", 255) for _ in range(6)
    ]
    pair_blocks = [
        (str(block), apply_random_edits(base))
        for block, base in enumerate(base_strings)
        for _ in range(2)
    ]
    items = [
        (item_id, block, text)
        for item_id, (block, text) in enumerate(large_block + pair_blocks)
    ]
    with Scratch(cluster_like) as scratch:
        pairs = find_similar_pairs(
            cluster_like.createDataFrame(items, "id int, block string, text string"),
            scratch,
        )
        assert bag(
            pairs, "least(id_a, id_b)", "greatest(id_a, id_b)", "edit_distance"
        ) == brute_force_similar_pairs(items)


@pytest.mark.parametrize("dataset", ["larger_sample_data", "odd_data", "empty_data"])
def test_near_duplicate_accounts_match_brute_force(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    users = fetch_sql_rows(
        data, "SELECT user_id, dob, country, city, username FROM stored_profiles"
    )
    expected = brute_force_similar_pairs(
        (user[0], user[1:4], user[4].lower()) for user in users if None not in user
    )
    assert expected or dataset == "empty_data"
    assert (
        bag(
            near_duplicate_accounts(spark, data),
            "user_id_a",
            "user_id_b",
            "edit_distance",
        )
        == expected
    )


def test_user_with_one_phone_and_many_emails_does_not_cause_skew(cluster_like):
    rows = (
        make_message(
            n, {"user_id": f"u{min(n, 1)}", "phone": "555", "email": f"{n}@a.example"}
        )
        for n in range(10_001)
    )
    contacts = user_contacts(messages(cluster_like, *rows))
    assert max(bag(contacts, "value").values()) == 2
    assert bag(min_users_by_contact(contacts)) == {("u0", "u0"): 1, ("u1", "u0"): 1}
