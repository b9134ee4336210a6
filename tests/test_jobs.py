"""Tests for the output tables and idempotency of the batch jobs."""

from collections import Counter
from pathlib import Path

import pytest

from starloom.jobs.ages import refresh_ages
from starloom.jobs.compaction import compact
from starloom.jobs.current_profiles import CurrentProfiles
from starloom.jobs.erasure import erase_users, exclude_user_messages
from starloom.jobs.exports import analyst_export_table, export_for_analysts, republish
from starloom.jobs.rekeying import key_map_table, rekey
from starloom.jobs.repair import repair_orphans
from starloom.jobs.revalidation import profile_quarantine_table, revalidate
from starloom.model import CONTACT, LOCATION, PROFILE_FIELDS, USER
from starloom.operators import skew
from starloom.operators.messages import erasure_requests
from starloom.operators.star import (
    denormalize_profiles,
    stack_keys,
    stack_tables,
    decode_star_records,
)
from starloom.operators.validation import strict_text_rules
from starloom.plans.catalog import equivalent_sql
from starloom.plans.upkeep.queries import profile_upsert
from starloom.sources.dataset import Dataset
from starloom.sources.folders import Folder
from starloom.sources.topics import FolderTopic
from starloom.sources.warehouse import ParquetWarehouse
from tests.feed import bag, body, profile, responses
from tests.sql import assert_tables_equal, run_sql, fetch_sql_rows


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def empty(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def copy(empty, data):
    empty.copy_from(data)
    return empty


@pytest.fixture(scope="module")
def stored(odd_data):
    return Counter(fetch_sql_rows(odd_data, "SELECT * FROM stored_rows"))


def content(warehouse):
    return bag(stack_tables(warehouse))


def test_repair_inserts_only_reported_rows(data, copy, stored):
    repaired = bag(
        repair_orphans(data.messages(), copy).filter("repaired"),
        "table_name",
        "row_key",
    )
    assert repair_orphans(data.messages(), copy).filter("repaired").isEmpty()
    recovered = Counter(
        row
        for row in fetch_sql_rows(data.path, "SELECT * FROM loaded_rows")
        if row[:2] in repaired
    )
    assert recovered and content(copy) == stored + recovered


def test_erasure_deletes_only_reported_rows_from_all_files(spark, data, copy, stored):
    requests = erasure_requests(data.envelopes())
    deleted = bag(erase_users(requests, copy))
    assert deleted and erase_users(requests, copy).isEmpty()
    assert content(copy) == Counter(row for row in stored if row[:2] not in deleted)
    assert bag(denormalize_profiles(copy)) < bag(denormalize_profiles(data))
    on_disk = spark.read.option("recursiveFileLookup", True).parquet(
        f"{copy.path}/user"
    )
    assert on_disk.join(requests, "user_id").isEmpty()


def test_erased_users_are_excluded_above_broadcast_threshold(data, monkeypatch):
    requests = erasure_requests(data.envelopes())
    broadcast_result = bag(exclude_user_messages(data.messages(), requests))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert (
        bag(exclude_user_messages(data.messages(), requests))
        == broadcast_result
        < bag(data.messages())
    )


def test_revalidation_retry_does_not_lose_or_duplicate_profiles(
    spark, tmp_path, data, copy, monkeypatch
):
    def fail_replace(*args):
        raise OSError("made to fail")

    rules = strict_text_rules()
    path = f"{tmp_path}/quarantine"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(copy, "replace", fail_replace)
        revalidate(copy, rules, path)
    assert (
        not revalidate(copy, rules, path).isEmpty()
        and revalidate(copy, rules, path).isEmpty()
    )
    valid = denormalize_profiles(copy)
    quarantined = profile_quarantine_table(spark, path).read()
    assert bag(valid, *PROFILE_FIELDS) + bag(quarantined, *PROFILE_FIELDS) == bag(
        denormalize_profiles(data), *PROFILE_FIELDS
    )


def test_rekeying_merges_rows_and_preserves_user_address_and_phone(
    spark, tmp_path, data, copy
):
    rekey(data, copy, f"{tmp_path}/key_map")
    key_map = key_map_table(spark, f"{tmp_path}/key_map").read()
    assert bag(stack_keys(copy, [LOCATION, CONTACT])) == Counter(
        set(bag(key_map, "table_name", "new_key"))
    )
    assert copy.read(CONTACT).count() < data.read(CONTACT).count()
    columns = ("user_id", "concat(street, ' ', postcode)", "phone", "missing_rows")
    assert bag(denormalize_profiles(copy), *columns) == bag(
        denormalize_profiles(data), *columns
    )


def test_in_place_age_refresh_is_idempotent(data, copy):
    first_run = refresh_ages(copy, copy, data.as_of)
    second_run = refresh_ages(copy, copy, data.as_of)
    assert bag(first_run, "is_changed")[True] > 0 == bag(second_run, "is_changed")[True]
    assert bag(second_run, "table_name", "row_key", "old_value") == bag(
        first_run, "table_name", "row_key", "new_value"
    )


def test_compaction_merges_files_and_preserves_rows_after_failure(
    copy, stored, monkeypatch
):
    def fail_rename(folder, target):
        raise OSError("made to fail")

    copy.replace(USER, copy.read(USER).repartition(9))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_rename)
        compact(copy)
    assert content(copy) == stored
    assert compact(copy)[0] == ("user", 9, 1)
    assert compact(copy)[0] == ("user", 1, 1)
    assert content(copy) == stored


def test_profile_upsert_is_independent_of_batching_and_order(spark, tmp_path, data):
    profiles = CurrentProfiles(spark, str(tmp_path))
    for batch_filter in ("msg_partition > 0", "msg_partition = 0", "msg_partition = 1"):
        profiles.start_from(data)
        profiles.apply(data.messages().filter(batch_filter))
    assert_tables_equal(
        profiles.read().toArrow(), run_sql(data.path, equivalent_sql(profile_upsert))
    )


def test_export_replaces_previous_version_and_writes_only_schema_columns(
    spark, tmp_path, data
):
    for _ in range(2):
        export = analyst_export_table(spark, str(tmp_path))
        superseded = export_for_analysts(data, export)
    assert {str(folder) for folder in tmp_path.iterdir()} == {
        *superseded,
        export.current().path,
    }
    exported = spark.read.parquet(export.current().path)
    assert (exported.columns, exported.count()) == (
        list(export.schema),
        data.read(USER).count(),
    )
    assert (Path(export.current().path) / "registration_year=1970").is_dir()


def test_republished_profiles_round_trip_through_consumer(spark, tmp_path, data):
    topic = FolderTopic(spark, str(tmp_path))
    republish(data, topic)
    assert bag(decode_star_records(topic.read()), *PROFILE_FIELDS) == bag(
        denormalize_profiles(data), *PROFILE_FIELDS
    )
    assert set(bag(topic.read(), "msg_partition", "msg_offset").values()) == {1}
