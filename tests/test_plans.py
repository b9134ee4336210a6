"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starloom.model import TABLES, USER
from starloom.operators.messages import filter_from_committed_offsets
from starloom.operators.profiles import extract_first_profiles, flatten_profiles
from starloom.operators.star import decode_star_records, filter_storable
from starloom.operators.validation import completeness_rules, filter_valid
from starloom.plans.catalog import all_queries
from starloom.sources.dataset import Dataset


def count_unconditional_parses(plan_text):
    """Count JSON parses run on every row. The rare fallback parse has a different input and is not counted."""
    return len(re.findall(r'concat\(\{"items_\w+":\[, if ', plan_text))


@pytest.fixture
def plan(cluster_like, sample_data, capsys):
    def explain(name):
        cluster_like.conf.set("spark.sql.maxMetadataStringLength", 1000)
        all_queries()[name](cluster_like, sample_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "flatten_profile",
        "json_encode",
        "isolate_bad_records",
        "json_decode",
        "table_user",
    ],
)
def test_narrow_transformations_parse_once_without_shuffle_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert count_unconditional_parses(plan_text) == 1
    assert not re.search("Exchange|Python|Arrow", plan_text)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("offset_gaps", "msg_value"),
        ("late_messages", "msg_value"),
        ("orphan_audit", "city"),
        ("top_cities", "street"),
    ],
)
def test_scans_prune_unused_columns(plan, name, unread):
    assert unread not in "".join(re.findall(r"ReadSchema: (\S+)", plan(name)))


def test_committed_offset_filter_is_pushed_down(spark, sample_data, capsys):
    data = Dataset(spark, sample_data)
    filter_from_committed_offsets(data.envelopes(), data.commits()).explain()
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,\d+\)",
        capsys.readouterr().out,
    )


def test_top_cities_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_cities"))


@pytest.mark.parametrize(
    "name", ["user_profile_view", "near_duplicate_accounts", "country_from_formats"]
)
def test_queries_use_equi_joins_without_forced_broadcast(plan, name):
    assert not re.search("Cartesian|Broadcast", plan(name))


def test_filters_on_all_fields_are_not_pushed_below_json_parse(
    spark, sample_data, capsys
):
    data = Dataset(spark, sample_data)
    complete_profiles = filter_valid(
        flatten_profiles(extract_first_profiles(data.responses())), completeness_rules()
    )
    for df in (
        filter_storable(decode_star_records(data.messages()), *TABLES),
        complete_profiles,
    ):
        df.join(data.read(USER), "user_id", "left_semi").explain()
        assert count_unconditional_parses(capsys.readouterr().out) == 1
