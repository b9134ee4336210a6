"""Tests that both warehouse implementations store the first row for each key unchanged."""

import os
from datetime import date

import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from starloom.model import CONTACT, LOCATION, USER
from starloom.sources import slices, tables
from starloom.sources.warehouse import ParquetWarehouse
from tests.feed import bag, make_df


def create_contacts_df(spark, *contacts):
    rows = [
        {"contact_id": key, "phone": phone, "place": index}
        for index, (key, phone) in enumerate(contacts)
    ]
    return make_df(spark, rows, {**CONTACT.schema, "place": "int"})


@pytest.mark.parametrize(
    "table", [USER, CONTACT, LOCATION], ids=lambda table: table.name
)
def test_append_with_few_buckets_is_parallelized_across_all_cores(
    spark, tmp_path, monkeypatch, table
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    num_rows = 2 * slices.ROWS_PER_APPENDED_BUCKET
    num_cores = 5
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
    df = spark.range(num_rows).selectExpr(
        *(f"string(id) AS {name}" for name in table.columns)
    )
    warehouse.append(table, df, num_rows)

    file_stats = (
        warehouse.read(table)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    row_counts = [row_count for _, row_count in file_stats]
    assert (
        sum(row_counts) == num_rows
        and max(row_counts) <= num_rows / num_cores
        and len(row_counts) < 2 * num_cores
    )
    for key in map(str, range(4)):
        existing_keys_df = warehouse.taken_keys(table, df.filter(df[table.key] == key))
        assert (
            bag(existing_keys_df, table.key) == {key: 1}
            and len(existing_keys_df.inputFiles()) == len(row_counts) / 2
        )


def test_insert_deduplicates_before_anti_join_without_broadcast(
    spark, tmp_path, monkeypatch
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    appended_dfs = []
    warehouse.insert(CONTACT, create_contacts_df(spark, ("a", "1")), ["place"])
    monkeypatch.setattr(
        warehouse, "append", lambda table, rows, row_count: appended_dfs.append(rows)
    )
    warehouse.insert(
        CONTACT,
        create_contacts_df(spark, ("a", "2"), ("b", "3"), ("b", "4")),
        ["place"],
    )
    assert [(row.contact_id, row.phone) for row in appended_dfs[0].collect()] == [
        ("b", "3")
    ]
    plan = appended_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.index("LeftAnti") < plan.index("min_by")


def test_catalog_table_reflects_writes_and_enforces_length_limits(spark, tmp_path):
    warehouse = ParquetWarehouse(
        spark, os.path.relpath(tmp_path / "it's here"), database="profiles_for_sql"
    )
    warehouse.create()
    for contacts in ([("a", "1")], [("b", "2")]):
        warehouse.insert(CONTACT, create_contacts_df(spark, *contacts), ["place"])
        assert bag(spark.table("profiles_for_sql.contact")) == bag(
            warehouse.read(CONTACT)
        )
    warehouse.replace(CONTACT, warehouse.read(CONTACT).filter("contact_id = 'b'"))
    assert bag(spark.table("profiles_for_sql.contact"), "contact_id") == {"b": 1}
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            "INSERT INTO profiles_for_sql.contact VALUES ('c', repeat('9', 21), NULL, NULL)"
        )
