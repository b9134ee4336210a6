"""Count corpus tokens and sum token weights per document.

The weight table grows with the corpus and is too large to broadcast. Its most frequent entries cover most of any text,
so those are broadcast and only rare tokens go through a shuffle join. The cutoff does not affect the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, inline, log2, octet_length

from starloom.llm.arrays import Tokens, list_array, segment_sums
from starloom.llm.documents import document_key, select_texts
from starloom.llm.tasks import map_texts
from starloom.operators.skew import salted_join
from starloom.runtime import union_all
from starloom.sources.folders import Scratch, stage

MAX_COMMON_TOKENS = 500_000
_MAX_COMMON_TOKEN_BYTES = 64
_DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class Tokenisation:
    """A tokeniser that lowercases ASCII letters, then applies `split`. `type` is the Spark type of the tokens."""

    split: Callable[[pa.Array], Tokens]
    type: str

    def __call__(self, texts: pa.Array) -> Tokens:
        return self.split(pc.ascii_lower(texts))


def count_tokens(docs: DataFrame, tokenisation: Tokenisation) -> DataFrame:
    """Return each `token` with its occurrence count `n`. Counts are pre-aggregated before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> list:
        tokens = tokenisation(batch["text"])
        return [tokens.vocabulary, np.bincount(tokens.codes)]

    counts = map_texts(
        select_texts(docs).select("text"),
        count_batch,
        f"token {tokenisation.type}, n long",
    )
    return counts.groupBy("token").agg(F.sum("n").alias("n"))


def _collect_common_tokens(token_table: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short tokens and their weights, using a histogram to avoid a sort."""
    short_tokens = token_table.filter(
        octet_length(col("token").cast("string")) <= _MAX_COMMON_TOKEN_BYTES
    )
    bucket = floor(4 * log2("n")).alias("level")
    histogram = (
        short_tokens.groupBy(bucket)
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        short_tokens.filter(bucket.isin(top_buckets.tolist()))
        .select("token", "weight")
        .toArrow()
        .combine_chunks()
    )


def sum_weights(
    docs: DataFrame,
    tokenisation: Tokenisation,
    token_table: DataFrame,
    unknown_weights_fn: Callable[[DataFrame], DataFrame] | None = None,
    max_common: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return `n_tokens`, `n_weighed` (tokens that have a weight) and the `total` weight per `document_key`.

    `token_table` has one row per `token`, with its count `n` and `weight`. If given, `unknown_weights_fn` computes
    weights for the distinct tokens missing from the table. Duplicate input rows produce a single output row.
    """
    common_tokens = docs.sparkSession.sparkContext.broadcast(
        _collect_common_tokens(token_table, max_common)
    )

    def sum_common(batch: pa.RecordBatch) -> list:
        tokens = tokenisation(batch["text"])
        # Build the hash table on the batch vocabulary, since it is the smaller side.
        indices = pc.index_in(common_tokens.value["token"], tokens.vocabulary)
        weights = np.full(len(tokens.vocabulary), np.nan)
        weights[indices.drop_null().to_numpy()] = (
            common_tokens.value["weight"].filter(indices.is_valid()).to_numpy()
        )
        rare, counts = tokens.only(np.isnan(weights)).counted()
        n_tokens = np.diff(tokens.bounds)
        n_rare = segment_sums(counts, rare.bounds)
        total = segment_sums(np.nan_to_num(weights)[tokens.codes], tokens.bounds)
        entries = pa.StructArray.from_arrays(
            [rare.vocabulary.take(rare.codes), counts], ["token", "times"]
        )
        return [
            batch["key"],
            n_tokens,
            n_tokens - n_rare,
            total,
            list_array(entries, rare.bounds),
        ]

    entry_type = f"struct<token: {tokenisation.type}, times: long>"
    schema = f"key {_DOCUMENT_KEY_TYPE}, n_tokens long, n_weighed long, total double, rare array<{entry_type}>"
    with Scratch(docs.sparkSession) as scratch:
        common_sums = scratch.stage(
            map_texts(
                select_texts(docs).select(document_key(), "text"), sum_common, schema
            )
        )
        rare = common_sums.select("key", inline("rare"))
        weights = token_table.select("token", "weight")
        if unknown_weights_fn:
            unknown_tokens = scratch.stage(
                rare.select("token").distinct().join(token_table, "token", "left_anti")
            )
            weights = weights.unionByName(unknown_weights_fn(unknown_tokens))
        rare_weights = salted_join(rare, weights, ["token"], "inner")
        rare_weights = rare_weights.selectExpr(
            "key", "times AS n_weighed", "times * weight AS total"
        )
        partial_sums = union_all([common_sums.drop("rare"), rare_weights])
        # Each copy of a duplicated row contributes the same sums and one non-null `n_tokens`, so divide by that count.
        totals = partial_sums.groupBy("key").agg(
            expr("max(n_tokens) AS n_tokens"),
            expr("sum(n_weighed) DIV count(n_tokens) AS n_weighed"),
            expr("sum(total) / count(n_tokens) AS total"),
        )
        return stage(totals)
