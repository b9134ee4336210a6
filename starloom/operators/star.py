"""Normalize flat records into star schema rows, check their constraints, and denormalize them again."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, from_json

from starloom.functions.barriers import expand_struct
from starloom.functions.dates import stored_day
from starloom.model import (
    ARRIVAL_COLUMNS,
    CONTACT,
    DATE_FIELDS,
    DATE_OF_BIRTH,
    DIMENSIONS,
    LOCATION,
    LOGIN,
    RECORD_SCHEMA,
    REGISTER,
    TABLES,
    USER,
    Table,
    to_ddl,
    distinct_field_names,
)
from starloom.operators.messages import decode_messages
from starloom.operators.skew import find_hot_key_hashes, salted_join
from starloom.runtime import union_all

STORABLE = "storable"
# Composite key that identifies a row in a union of several tables.
ROW_ID = ["table_name", "row_key"]
# ROW_ID for joins and grouping: Spark sorts by a prefix of the first column, so the selective column goes first.
ROW_ID_KEY_FIRST = ["row_key", "table_name"]
_JOIN_ORDER = (DATE_OF_BIRTH, REGISTER, CONTACT, LOCATION, LOGIN)


class StarReader(Protocol):
    """Interface for reading the six star schema tables."""

    def read(self, table: Table) -> DataFrame: ...


def with_stored_dates(profiles: DataFrame) -> DataFrame:
    """Convert the date strings of flattened profiles to dates. Values the consumer cannot parse become null."""
    return profiles.withColumns(
        {
            name: stored_day(col(name))
            for name in DATE_FIELDS
            if name in profiles.columns
        }
    )


def fields_with_user_id(tables: Sequence[Table]) -> list[str]:
    """Return `user_id` followed by the field names of `tables`, without duplicates."""
    return list(dict.fromkeys([USER.key, *distinct_field_names(tables)]))


def decode_star_records(
    messages: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Decode messages into arrival columns, `user_id` and the fields of `tables`, using their storage types."""
    decoded = decode_messages(
        messages.select(*ARRIVAL_COLUMNS, "msg_value"), fields_with_user_id(tables)
    )
    return with_stored_dates(decoded.drop("msg_value"))


def _constraint_status_sql(tables: Sequence[Table]) -> str:
    has_null_key = " OR ".join(f"{table.key} IS NULL" for table in tables)
    fields = dict.fromkeys(field for table in tables for field in table.text_fields)
    is_too_long = " OR ".join(
        f"char_length({field.name}) > {field.width}" for field in fields
    )
    return f"CASE WHEN {has_null_key} THEN 'null_key' WHEN {is_too_long} THEN 'value_too_long' ELSE '{STORABLE}' END"


def constraint_status(*tables: Table) -> Column:
    """Return a record's status across `tables`: `null_key`, `value_too_long` or `storable`, in that precedence."""
    return expr(_constraint_status_sql(tables))


def filter_storable(records: DataFrame, *tables: Table) -> DataFrame:
    """Return the records that satisfy the constraints of all `tables`."""
    return records.filter(constraint_status(*tables) == STORABLE)


def _row_id_exprs(table: Table) -> list[str]:
    return [f"'{table.name}' AS table_name", f"{table.key} AS row_key"]


def _wide_row_exprs(table: Table) -> list[str]:
    """Build expressions that project a table's row onto the shared wide schema: table name, key and 28 fields."""
    fields = [
        name if name in table.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in RECORD_SCHEMA.items()
    ]
    return [*_row_id_exprs(table), *fields]


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into six wide-schema rows, each with its table's constraint status as `verdict`."""
    row_exprs = (
        f"struct({', '.join(_wide_row_exprs(table))}, {_constraint_status_sql([table])} AS verdict)"
        for table in TABLES
    )
    return records.selectExpr(
        *ARRIVAL_COLUMNS, f"inline(array({', '.join(row_exprs)}))"
    )


def split_records_as_json(
    records: DataFrame, tables: Sequence[Table] = TABLES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and table, with `table_name`, `row_key`, `verdict`, `row_json` and the `keep` columns.

    JSON serialization happens last, so it only runs for rows that pass downstream filters.
    """
    status_cases = " ".join(
        f"WHEN '{table.name}' THEN {_constraint_status_sql([table])}"
        for table in tables
    )
    json_cases = " ".join(
        f"WHEN '{table.name}' THEN to_json(struct({', '.join(table.columns)}))"
        for table in tables
    )
    case_exprs = (
        f"CASE table_name {status_cases} END AS verdict",
        f"CASE table_name {json_cases} END AS row_json",
    )
    return unpivot_keys(records, tables, keep=["*"]).selectExpr(
        *ARRIVAL_COLUMNS, *ROW_ID, *case_exprs, *keep
    )


def filter_by_table(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose `table_name` matches `table`."""
    return df.filter(f"table_name = '{table.name}'")


def rows_from_json(df: DataFrame, table: Table) -> DataFrame:
    """Parse one table's rows from `split_records_as_json` output back into typed columns."""
    parsed_row = from_json("row_json", to_ddl(table.schema))
    return filter_by_table(df, table).select(
        *ARRIVAL_COLUMNS, expand_struct(parsed_row)
    )


def rejected_rows(records: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the rows that violate their table's constraints as JSON, with the constraint status as `reason`."""
    invalid_records = records.filter(constraint_status(*tables) != STORABLE)
    table_rows = split_records_as_json(invalid_records, tables)
    return table_rows.filter(f"verdict <> '{STORABLE}'").withColumnRenamed(
        "verdict", "reason"
    )


def find_constraint_violations(records: DataFrame) -> DataFrame:
    """Return one row for each null key or length violation, per record and table."""
    checks = []
    for table in TABLES:
        checks.append(
            f"{table.key} IS NULL, '{table.name}', '{table.key}', 'null_key', NULL, NULL"
        )
        for field in table.text_fields:
            length = f"char_length({field.name})"
            width = field.width
            checks.append(
                f"{length} > {width}, '{table.name}', '{field.name}', 'value_too_long', {length}, {width}"
            )
    aliases = "is_broken, table_name, column_name, violation, actual_length, max_length"
    invalid_records = records.filter(constraint_status(*TABLES) != STORABLE)
    check_results = invalid_records.selectExpr(
        *ARRIVAL_COLUMNS, f"stack({len(checks)}, {', '.join(checks)}) AS ({aliases})"
    )
    return check_results.filter("is_broken").drop("is_broken")


def stack_tables(reader: StarReader, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Union all six tables in the shared wide schema, followed by their `extra_columns`."""
    return union_all(
        reader.read(table).selectExpr(*_wide_row_exprs(table), *extra_columns)
        for table in TABLES
    )


def stack_keys(
    reader: StarReader,
    tables: Sequence[Table] = TABLES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `table_name`, `row_key` and `extra_columns` for every row stored in `tables`."""
    return union_all(
        reader.read(table).selectExpr(*_row_id_exprs(table), *extra_columns)
        for table in tables
    )


def unpivot_keys(
    df: DataFrame, tables: Sequence[Table], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each user's or record's key columns for `tables` into `table_name` and `row_key`."""
    pairs = ", ".join(f"'{table.name}', {table.key}" for table in tables)
    return df.selectExpr(
        *keep, f"stack({len(tables)}, {pairs}) AS (table_name, row_key)"
    )


def count_users_per_key(reader: StarReader, tables: Sequence[Table]) -> DataFrame:
    """Count the users per non-null foreign key to `tables`, as `users`."""
    return (
        unpivot_keys(reader.read(USER), tables)
        .dropna()
        .groupBy(*ROW_ID_KEY_FIRST)
        .agg(count("*").alias("users"))
    )


def denormalize_profiles(
    reader: StarReader, dimensions: Sequence[Table] = DIMENSIONS
) -> DataFrame:
    """Left join users to their dimensions, counting unmatched foreign keys in `missing_rows`.

    Each join shuffles the columns added by earlier joins, so the widest dimensions are joined last.
    """
    dimensions = sorted(dimensions, key=_JOIN_ORDER.index)
    profiles = reader.read(USER).selectExpr(*USER.columns)
    hot_key_hashes = find_hot_key_hashes(
        profiles, [[table.key] for table in dimensions]
    )
    for table, hashes in zip(dimensions, hot_key_hashes):
        dimension_rows = reader.read(table).selectExpr(
            *table.columns, f"true AS _in_{table.name}"
        )
        profiles = salted_join(profiles, dimension_rows, [table.key], hot=hashes)
    match_flags = [f"_in_{table.name}" for table in dimensions]
    missing_count_sql = " + ".join(
        f"CAST({flag} IS NULL AS int)" for flag in match_flags
    )
    return profiles.withColumn("missing_rows", expr(missing_count_sql)).drop(
        *match_flags
    )
