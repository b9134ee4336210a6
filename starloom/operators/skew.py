"""Salted joins for skewed keys, and broadcasts guarded by row counts."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit, when

from starloom.operators.bloom import bloom_prefilter
from starloom.operators.ranges import sample_rows

# Only numeric columns are broadcast, so this many rows stay within about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000
# Bloom filter size in 64-bit words, which gives one byte per key at MAX_BROADCAST_ROWS.
FILTER_WORDS = 250_000
SAMPLES_PER_BUCKET = 30
_MIN_SALT_BUCKETS = 32
_ROWS_PER_BUCKET = 4_000_000
# Caps the sample size. The limit is reached at about 250 billion rows.
_MAX_SALT_BUCKETS = 65_536


def salt_bucket_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the number of salt buckets per hot key. A key is hot if it exceeds one bucket's share of all rows."""
    buckets_for_parallelism = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        _MAX_SALT_BUCKETS,
        max(_MIN_SALT_BUCKETS, buckets_for_parallelism, row_count // _ROWS_PER_BUCKET),
    )


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def key_hash_in(key: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that tests whether the `xxhash64` of the key columns is in `hashes`."""
    if not hashes:
        return lit(False)
    return expr(f"{_hash_sql(key)} IN ({', '.join(f'{value}L' for value in hashes)})")


def sample_for_skew(df: DataFrame) -> list[Row]:
    """Sample about `salt_bucket_count` times `SAMPLES_PER_BUCKET` rows for skew detection.

    The sample only affects how work is distributed across tasks, never the result.
    """
    row_count = df.count()
    return sample_rows(
        df,
        row_count,
        salt_bucket_count(df.sparkSession, row_count) * SAMPLES_PER_BUCKET,
    )


def hot_hashes_from_sample(sampled_hashes: Iterable[int]) -> list[int]:
    """Return the hashes that occur more than `SAMPLES_PER_BUCKET` times in a `sample_for_skew` result."""
    return sorted(
        value
        for value, count in Counter(sampled_hashes).items()
        if count > SAMPLES_PER_BUCKET
    )


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return the hashes of the hot values for each of `keys`. Only the key columns are read."""
    sample = sample_for_skew(
        df.selectExpr(
            *(f"{_hash_sql(key)} AS key_{index}" for index, key in enumerate(keys))
        )
    )
    return [
        hot_hashes_from_sample(row[index] for row in sample)
        for index in range(len(keys))
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table that is unique on `key`, salting hot keys. `how` is `left` or `inner`.

    Rows with a hot key, including null, are spread across salt buckets, and only that key's lookup row is
    replicated to each bucket. The salt is a hash of the whole row, so it is deterministic across task retries.
    `hot` takes the key's hashes from `find_hot_key_hashes`. If omitted, `df` is sampled first to find them.
    """
    if hot is None:
        [hot] = find_hot_key_hashes(df, [key])
    if not hot:
        return df.join(lookup, list(key), how)
    num_buckets = salt_bucket_count(df.sparkSession)
    is_hot = key_hash_in(key, hot)
    salted = df.withColumn(
        "_salt", when(is_hot, expr(f"pmod(hash(*), {num_buckets})")).otherwise(0)
    )
    salts = when(is_hot, expr(f"sequence(0, {num_buckets - 1})")).otherwise(
        expr("array(0)")
    )
    return salted.join(
        lookup.withColumn("_salt", explode(salts)), [*key, "_salt"], how
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of one or two numeric columns is small enough to broadcast. Triggers a count."""
    return df.count() <= MAX_BROADCAST_ROWS


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large `table` to a superset of the rows whose key occurs in `batch`, without shuffling the table.

    `batch` should be cached or staged. Rows are dropped during the scan, so downstream cost scales with the batch.
    At most `FILTER_WORDS` rows are broadcast: the batch's key hashes or, for a larger batch, a Bloom filter of them.
    If the batch would saturate the filter, the table is returned unfiltered.
    """
    hashes = batch.selectExpr(f"{_hash_sql(key)} AS _wanted")
    key_count = hashes.count()
    if key_count > MAX_BROADCAST_ROWS:
        return table
    if key_count > FILTER_WORDS:
        return bloom_prefilter(table, batch, ", ".join(key), FILTER_WORDS)
    return table.join(
        broadcast(hashes), expr(f"{_hash_sql(key)} = _wanted"), "left_semi"
    )
