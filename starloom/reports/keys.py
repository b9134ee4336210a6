"""Reports on the topic's keys: duplicates, heavy hitters and case collisions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.keys import content_hash
from starloom.model import ARRIVAL_COLUMNS, TABLES
from starloom.operators.messages import decode_messages
from starloom.operators.skew import salted_join, salt_bucket_count
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    STORABLE,
    StarReader,
    split_records_as_json,
    stack_keys,
    decode_star_records,
    constraint_status,
)
from starloom.runtime import union_all
from starloom.sources.folders import stage

# The frequent-items sketch's count error is bounded by this factor * rows seen / number of counters.
_SKETCH_ERROR_FACTOR = 3.5


def _candidate_row_hashes(messages: DataFrame) -> DataFrame:
    """Return the row key and `content` hash per message and table, for rows that meet the table's constraints."""
    hash_cols = {
        table.name: when(
            constraint_status(table) == STORABLE, content_hash(table.attributes)
        )
        for table in TABLES
    }
    records = decode_star_records(messages).withColumns(hash_cols)
    deduplicated = records.select(
        *ARRIVAL_COLUMNS, *(table.key for table in TABLES), *hash_cols
    ).distinct()
    stack_args = ", ".join(
        f"'{table.name}', {table.key}, `{table.name}`" for table in TABLES
    )
    return deduplicated.selectExpr(
        *ARRIVAL_COLUMNS,
        f"stack({len(TABLES)}, {stack_args}) AS (table_name, row_key, content)",
    ).dropna()


def find_duplicate_keys(messages: DataFrame) -> DataFrame:
    """Find table keys that occur in multiple messages and count the candidate rows that conflict with the first one."""
    grouped = _candidate_row_hashes(messages).groupBy(*ROW_ID_KEY_FIRST, "content")
    variants = grouped.agg(
        count("*").alias("copies"), F.min(struct(*ARRIVAL_COLUMNS)).alias("first")
    )
    key_stats = variants.groupBy(*ROW_ID_KEY_FIRST).agg(
        expr("sum(copies) AS offers"),
        expr("count(*) AS variants"),
        expr("sum(copies) - min_by(copies, first) AS conflicting"),
        expr("min(first).msg_partition AS first_partition"),
        expr("min(first).msg_offset AS first_offset"),
    )
    return key_stats.filter("offers > 1").selectExpr(
        *ROW_ID, "* EXCEPT (table_name, row_key)"
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find key values that occur in at least `min_share` of deliveries, in a single pass with bounded memory.

    Estimation error is at most 0.25 * `min_share`, so a threshold of 0.75 * `min_share` reports every value that
    reaches `min_share` and none below half of it. Per-task sketches are merged in two stages so that no single
    task receives them all.
    """
    key_cols = [table.key for table in TABLES]
    num_counters = math.ceil(4 * _SKETCH_ERROR_FACTOR / min_share)
    key_values = (
        decode_messages(messages, key_cols)
        .unpivot([], key_cols, "key_name", "key_value")
        .dropna()
    )
    salted = key_values.withColumn(
        "group", spark_partition_id() % salt_bucket_count(messages.sparkSession)
    )
    partial_sketches = salted.groupBy("key_name", "group").agg(
        expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch"),
        count("*").alias("rows"),
    )
    top_k = partial_sketches.groupBy("key_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / min_share)}) AS leaders"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = top_k.selectExpr(
        "key_name", "inline(leaders) AS (key_value, estimated_rows)", "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= col("total_rows") * (0.75 * min_share)
    )


def find_case_collisions(messages: DataFrame, star: StarReader) -> DataFrame:
    """Find stored and candidate keys that differ only in case and would collide in a case-insensitive database.

    Each row includes its group's `kept_key`: the smallest stored variant, or the first to arrive if none is stored.
    """
    candidates = split_records_as_json(decode_star_records(messages)).filter(
        f"verdict = '{STORABLE}'"
    )
    incoming_keys = candidates.select(
        *ROW_ID_KEY_FIRST, struct(*ARRIVAL_COLUMNS).alias("arrival")
    ).distinct()
    variants = (
        union_all([incoming_keys, stack_keys(star)])
        .groupBy(*ROW_ID_KEY_FIRST)
        .agg(
            expr("any(arrival IS NULL) AS is_stored"),
            count("arrival").alias("offers"),
            F.min("arrival").alias("first"),
        )
    )
    variants = stage(variants.withColumn("folded_key", lower("row_key")))
    groups = variants.groupBy("folded_key", "table_name").agg(
        expr(
            "min_by(row_key, struct(IF(is_stored, NULL, first), row_key)) AS kept_key"
        ),
        count("*").alias("size"),
    )
    collisions = salted_join(
        variants, groups.filter("size > 1"), ["folded_key", "table_name"], "inner"
    )
    return collisions.select(*ROW_ID, "is_stored", "offers", "kept_key")
