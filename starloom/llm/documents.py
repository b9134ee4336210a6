"""Shared helpers for document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from starloom.operators.skew import fits_broadcast
from starloom.sources.folders import stage


def text_or_empty(repaired: bool = True) -> Column:
    """Return `text` with nulls as empty strings. If `repaired` is true, replace invalid UTF-8 bytes with U+FFFD."""
    text = col("text").cast("string")
    return coalesce(make_valid_utf8(text) if repaired else text, lit(""))


def select_texts(docs: DataFrame, repaired: bool = True) -> DataFrame:
    """Select `doc_id` and `text`, normalizing the text with `text_or_empty`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty(repaired).alias("text"),
    )


def document_key() -> Column:
    """Build a join `key` from the id and text hash, to distinguish documents with null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of `n_folds` held out from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row regardless of how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows it, to avoid shuffling document text in a join.

    Expects a staged DataFrame with only a few numeric columns.
    """
    return broadcast(df) if fits_broadcast(df) else df


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` using `keep_flags`, which has a `doc_id` and a `kept` flag for each input row.

    Rows with the same id are retained if any of them is kept, then deduplicated on id and text.
    """
    by_id = keep_flags.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_ids = stage(by_id.filter("NOT kept OR n_rows > 1"))

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unaffected_docs = join_on_id(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        join_on_id(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
