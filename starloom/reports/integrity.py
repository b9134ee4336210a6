"""Warehouse audits: table metadata, column profiling, referential integrity and source reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    char_length,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from starloom.functions.text import digest_checks, is_blank
from starloom.model import (
    ARRIVAL_COLUMNS,
    CONTACT,
    DIMENSIONS,
    LOCATION,
    TABLES,
    USER,
    Field,
    Table,
)
from starloom.operators.keyed import first_per_key
from starloom.operators.messages import decode_user_records
from starloom.operators.skew import find_hot_key_hashes, salted_join
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    StarReader,
    unpivot_keys,
    stack_keys,
)
from starloom.operators.validation import filter_accepted, validate_responses
from starloom.runtime import map_concurrently, union_all
from starloom.sources.tables import literal_df
from starloom.sources.warehouse import ParquetWarehouse

_DESCRIPTION_SCHEMA = {
    "table_name": "string",
    "column_position": "int",
    "column_name": "string",
    "data_type": "string",
    "max_length": "int",
    "is_key": "boolean",
    "row_count": "bigint",
}


def _declared_type(column: StructField) -> tuple[str, int | None]:
    """Return a column's declared type and maximum length.

    Spark reads a varchar as a string and keeps the declared type in the column metadata.
    """
    type_string = column.metadata.get(
        "__CHAR_VARCHAR_TYPE_STRING", column.dataType.simpleString()
    )
    data_type, _, max_length = type_string.removesuffix(")").partition("(")
    return data_type, int(max_length) if max_length else None


def describe_tables(warehouse: ParquetWarehouse) -> DataFrame:
    """Return each column's catalog metadata, including maximum length, primary key flag and table row count."""
    spark = warehouse.spark

    def describe_table(table: Table) -> list[tuple]:
        catalog_name = warehouse.catalog_name(table)
        primary_key = (
            spark.sql(f"SHOW TBLPROPERTIES {catalog_name} ('primary_key')")
            .first()
            .value
        )
        table_df = spark.table(catalog_name)
        row_count = table_df.count()
        return [
            (
                table.name,
                position,
                column.name,
                *_declared_type(column),
                column.name == primary_key,
                row_count,
            )
            for position, column in enumerate(table_df.schema, start=1)
        ]

    column_rows = [
        row for rows in map_concurrently(spark, describe_table, TABLES) for row in rows
    ]
    return literal_df(spark, column_rows, _DESCRIPTION_SCHEMA)


def _unpivot_values(star: StarReader, table: Table) -> DataFrame:
    """Unpivot a table to one row per value, with strings in `text` and integers or epoch days in `number`."""

    def build_stack_args(field: Field) -> str:
        text_sql = field.name if field.type == "string" else "string(NULL)"
        number_sql = {
            "string": "int(NULL)",
            "int": field.name,
            "date": f"unix_date({field.name})",
        }[field.type]
        return f"'{field.name}', {text_sql}, {number_sql}"

    stack_sql = f"stack({len(table.fields)}, {', '.join(map(build_stack_args, table.fields))}) AS (column_name, text, number)"
    return star.read(table).selectExpr(f"'{table.name}' AS table_name", stack_sql)


def _min_max_text_sql(agg: str) -> str:
    number_sql = (
        f"IF(is_date, string(date_from_unix_date({agg}_number)), string({agg}_number))"
    )
    return f"coalesce({agg}_text, {number_sql}) AS {agg}_value"


def profile_columns(star: StarReader) -> DataFrame:
    """Profile each warehouse column: null, blank and exact distinct counts, min/max, and longest vs. declared length."""
    group_cols = ["table_name", "column_name"]
    value_counts = (
        union_all(_unpivot_values(star, table) for table in TABLES)
        .groupBy(*group_cols, "text", "number")
        .count()
    )
    is_null = expr("text IS NULL AND number IS NULL")
    column_stats = value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_values"),
        F.sum(when(is_blank("text"), col("count"))).alias("blank_values"),
        count_if(~is_null).alias("distinct_values"),
        *(
            expr(f"{agg}({value_col}) AS {agg}_{value_col}")
            for agg in ("min", "max")
            for value_col in ("text", "number")
        ),
        F.max(char_length("text")).alias("longest_text"),
    )
    column_metadata = literal_df(
        value_counts.sparkSession,
        [
            (table.name, field.name, field.type == "date", field.width)
            for table in TABLES
            for field in table.fields
        ],
        {
            "table_name": "string",
            "column_name": "string",
            "is_date": "boolean",
            "max_length": "int",
        },
    )
    return column_metadata.join(column_stats, group_cols, "left").selectExpr(
        *group_cols,
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("row_count", "null_values", "blank_values", "distinct_values")
        ),
        _min_max_text_sql("min"),
        _min_max_text_sql("max"),
        "longest_text",
        "max_length",
    )


def find_referential_violations(star: StarReader) -> DataFrame:
    """Find users with null or dangling foreign keys, and dimension rows that no user references."""
    foreign_keys = unpivot_keys(star.read(USER), DIMENSIONS, keep=["user_id"])
    dimension_keys = stack_keys(star, DIMENSIONS)
    dangling = salted_join(
        foreign_keys,
        dimension_keys.withColumn("is_stored", lit(True)),
        ROW_ID_KEY_FIRST,
    ).filter("is_stored IS NULL")
    unreferenced = dimension_keys.join(
        foreign_keys.select(*ROW_ID_KEY_FIRST).distinct(), ROW_ID_KEY_FIRST, "left_anti"
    )
    return dangling.selectExpr(
        "table_name",
        "user_id",
        "row_key",
        "IF(row_key IS NULL, 'null_reference', 'missing_row') AS problem",
    ).unionByName(
        unreferenced.withColumn("problem", lit("unreferenced_row")),
        allowMissingColumns=True,
    )


def find_misattributions(
    messages: DataFrame,
    star: StarReader,
    tables: tuple[Table, ...] = (LOCATION, CONTACT),
) -> DataFrame:
    """Find string attributes whose stored value for a user differs from that user's first message with the same key."""

    def build_array_sql(table: Table) -> str:
        return f"array({', '.join(table.attributes)})"

    def read_stored_rows(table: Table) -> DataFrame:
        columns = (
            lit(table.name),
            table.key,
            lit(table.attributes),
            expr(build_array_sql(table)),
        )
        return (
            star.read(table)
            .select(*columns)
            .toDF(*ROW_ID, "column_name", "stored_value")
        )

    key_cols = ["user_id", *ROW_ID]
    records = decode_user_records(
        messages, [name for table in tables for name in table.columns]
    )
    stack_args = ", ".join(
        f"'{table.name}', {table.key}, {build_array_sql(table)}" for table in tables
    )
    stack_sql = (
        f"stack({len(tables)}, {stack_args}) AS (table_name, row_key, sent_value)"
    )
    candidates = records.selectExpr("user_id", *ARRIVAL_COLUMNS, stack_sql)
    foreign_keys = unpivot_keys(star.read(USER), tables, keep=["user_id"])
    first_sent = first_per_key(candidates, key_cols, ARRIVAL_COLUMNS).join(
        foreign_keys, key_cols, "left_semi"
    )
    [hot_hashes] = find_hot_key_hashes(foreign_keys, [ROW_ID_KEY_FIRST])
    joined = salted_join(
        first_sent,
        union_all(map(read_stored_rows, tables)),
        ROW_ID_KEY_FIRST,
        "inner",
        hot_hashes,
    )
    value_pairs = joined.select(
        *key_cols, inline(arrays_zip("column_name", "stored_value", "sent_value"))
    )
    mismatches = value_pairs.filter("stored_value IS DISTINCT FROM sent_value")
    return mismatches.select(
        "user_id", "table_name", "column_name", "row_key", "stored_value", "sent_value"
    )


def audit_logins(logins: DataFrame) -> DataFrame:
    """Verify each login's password digests and count the other logins with the same password or username."""
    checks = {f"{name}_ok": check for name, check in digest_checks().items()}
    credential_cols = ("password", "username")
    audit = logins.withColumns(checks).select("login_id", *checks, *credential_cols)
    for name, hot_hashes in zip(
        credential_cols,
        find_hot_key_hashes(logins, [[name] for name in credential_cols]),
    ):
        duplicates = (
            logins.groupBy(name)
            .agg(expr("count(*) - 1 AS others"))
            .filter("others > 0")
        )
        duplicate_count = when(isnotnull(name), zeroifnull("others"))
        audit = (
            salted_join(audit, duplicates, [name], hot=hot_hashes)
            .withColumn(f"same_{name}", duplicate_count)
            .drop(name, "others")
        )
    return audit


def reconcile_users(
    responses: DataFrame, messages: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each user's furthest pipeline stage: `fetched` in a valid response, `published` to the topic, or `stored`."""
    stage_events = union_all(
        [
            filter_accepted(validate_responses(responses)).selectExpr(
                "user_id", "'fetched' AS stage", "fetched_at AS seen"
            ),
            decode_user_records(messages)
            .distinct()
            .selectExpr("user_id", "'published' AS stage", "msg_timestamp AS seen"),
            users.selectExpr("user_id", "'stored' AS stage"),
        ]
    )
    totals = stage_events.groupBy("user_id").agg(
        expr("count_if(stage = 'fetched') AS accepted_responses"),
        expr("count_if(stage = 'published') AS messages"),
        expr("any(stage = 'stored') AS is_stored"),
        F.max("seen").alias("last_seen"),
    )
    stage_sql = "CASE WHEN is_stored THEN 'stored' WHEN messages > 0 THEN 'published' ELSE 'fetched' END AS delivery_stage"
    return totals.selectExpr(
        "user_id", "accepted_responses", "messages", "is_stored", stage_sql, "last_seen"
    )
