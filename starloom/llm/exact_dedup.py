"""Exact deduplication in stages: group by text length, then by prefix hash, then by full-text hash.

A document with a unique key at any stage skips the remaining stages. Only ids and keys are shuffled, counts are
partially aggregated before the shuffle, and the joins back to the documents salt their hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, substring, xxhash64

from starloom.llm.documents import filter_documents, select_texts
from starloom.operators.skew import find_hot_key_hashes, salted_join, prefilter_by_keys
from starloom.runtime import union_all
from starloom.sources.folders import stage

PREFIX_CHARS = 256
_LENGTH_KEY = ["n_bytes"]
_PREFIX_KEY = ["n_bytes", "prefix_hash"]


def with_blocking_keys(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Return `doc_id` and the unmodified `text` with two cheap blocking keys, `n_bytes` and `prefix_hash`."""
    prefix_hash = xxhash64(substring("text", 1, prefix_chars))
    return select_texts(docs, repaired=False).withColumns(
        {"n_bytes": octet_length("text"), "prefix_hash": prefix_hash}
    )


def _split_by_uniqueness(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key is unique, and the keys that occur more than once."""
    value_aggs = (
        F.max(name).alias(name) for name in df.columns if name not in key_cols
    )
    groups = stage(
        df.groupBy(*key_cols).agg(count("*").alias("group_size"), *value_aggs)
    )
    unique_rows = groups.filter("group_size = 1").withColumn("keep_id", col("doc_id"))
    return unique_rows, groups.filter("group_size > 1").select(*key_cols)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group identical texts and flag the row with the largest id in each group as kept.

    Returns `doc_id`, `keep_id`, `group_size` and `kept` for each row, followed by the keys `n_bytes`, `prefix_hash` and
    `sha256`. `sha256` is null if the first two keys already show that the row is unique.

    The second scan skips rows known to be unique if the candidate keys are small enough to broadcast. Otherwise it
    hashes them and filters afterwards, which is cheaper than shuffling texts. Repeated rows are each counted and get
    the same result. A null id sorts below all others.
    """
    keyed_docs = with_blocking_keys(docs, prefix_chars)
    doc_keys = stage(keyed_docs.drop("text"))
    hot_lengths, hot_prefixes = find_hot_key_hashes(
        doc_keys, [_LENGTH_KEY, _PREFIX_KEY]
    )
    unique_by_length, duplicate_lengths = _split_by_uniqueness(doc_keys, _LENGTH_KEY)
    same_length = salted_join(
        doc_keys, duplicate_lengths, _LENGTH_KEY, "inner", hot_lengths
    )
    unique_by_prefix, duplicate_prefixes = _split_by_uniqueness(
        same_length, _PREFIX_KEY
    )

    hashed = (
        prefilter_by_keys(keyed_docs, duplicate_prefixes, _PREFIX_KEY)
        .withColumn("sha256", sha2("text", 256))
        .drop("text")
    )
    candidates = stage(
        salted_join(hashed, duplicate_prefixes, _PREFIX_KEY, "inner", hot_prefixes)
    )
    groups = candidates.groupBy("sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    result = union_all(
        [
            salted_join(candidates, groups, ["sha256"], "inner"),
            unique_by_length,
            unique_by_prefix,
        ]
    )
    return result.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        *_PREFIX_KEY,
        "sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all its columns."""
    return filter_documents(docs, find_exact_duplicates(docs))
