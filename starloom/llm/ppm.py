"""Text scoring with prediction by partial matching (PPM), using a trie of byte contexts stored as a DataFrame.

Each byte is predicted from the longest context in which it was observed. Every longer known context incurs an escape,
whose count is that context's number of distinct symbols: method C of Moffat, "Implementing the PPM Data Compression
Scheme" (1990). After an escape, the context's symbols are excluded from shorter contexts. Shorter contexts contain all
of those symbols, so the exclusion factor depends only on the escaped context and is stored in its escape weight.

A trie path is encoded as an integer with one 9-bit digit per symbol, most recent last. A byte is encoded as its value
plus 1, the start or end of a text as 257, and an escape as a final digit of 0.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    sequence,
    shiftleft,
    shiftright,
)

from starloom.llm.arrays import Tokens, utf8_bytes
from starloom.llm.token_tables import (
    MAX_COMMON_TOKENS,
    Tokenisation,
    count_tokens,
    sum_weights,
)
from starloom.operators.skew import salted_join
from starloom.runtime import union_all
from starloom.sources.folders import stage

DIGIT_BITS = 9
_BOUNDARY = SYMBOLS = 257
MAX_ORDER = 63 // DIGIT_BITS - 1


def _encode_paths(order: int, texts: pa.Array) -> Tokens:
    data, offsets = utf8_bytes(texts)
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], _BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    paths = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _BOUNDARY
        paths |= np.left_shift(symbols, lag * DIGIT_BITS, dtype=np.int64)
    return Tokens.of(pa.array(paths), offsets)


def path_tokens(order: int) -> Tokenisation:
    """Return a tokenisation that encodes each byte and end marker, with its `order` preceding symbols, as a path."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    return Tokenisation(partial(_encode_paths, order), "long")


def _last_symbols(path: str, depth: str) -> Column:
    return expr(
        f"{path} & (shiftrightunsigned(-1L, 1) >> (63 - {DIGIT_BITS} * ({depth})))"
    )


def _explode_depths(df: DataFrame, order: int) -> DataFrame:
    return df.withColumn("depth", explode(sequence(lit(1), lit(order + 1))))


@dataclass(frozen=True)
class PpmModel:
    """A PPM model. `trie` has one row per `path`, with its `depth`, log10 `weight` and count `n` (0 for escapes)."""

    trie: DataFrame
    order: int

    def weigh(self, paths: DataFrame) -> DataFrame:
        """Compute the `weight` of each full path in `token`: its longest known suffix plus the escapes to reach it."""
        symbol_path = _last_symbols("token", "depth")
        escape_path = shiftleft(shiftright(symbol_path, DIGIT_BITS), DIGIT_BITS)
        lookup_keys = _explode_depths(paths, self.order).select(
            "token", explode(array(symbol_path, escape_path)).alias("path")
        )
        matches = (
            salted_join(lookup_keys, self.trie, ["path"])
            .groupBy("token")
            .agg(
                expr("max(struct(depth, weight)) FILTER (WHERE n > 0) AS found"),
                expr(
                    "sort_array(collect_list(struct(depth, weight)) FILTER (WHERE n = 0)) AS escapes"
                ),
            )
        )
        symbol_weight = f"coalesce(found.weight, -log10({SYMBOLS}))"
        escape_weights = (
            "filter(escapes, escape -> escape.depth > coalesce(found.depth, 0)).weight"
        )
        return matches.selectExpr(
            "token",
            f"aggregate({escape_weights}, {symbol_weight}, (total, weight) -> total + weight) AS weight",
        )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting every byte of every row in contexts of up to `order` bytes, lowercasing A-Z.

    A context has at most 257 symbols or child contexts, which bounds the group size in the windows and the join.
    """
    exploded_counts = _explode_depths(count_tokens(docs, path_tokens(order)), order)
    counts = exploded_counts.groupBy(
        _last_symbols("token", "depth").alias("path"), "depth"
    ).agg(F.sum("n").alias("n"))
    counts = counts.withColumn("context", shiftright("path", DIGIT_BITS))
    symbols = stage(
        counts.withColumn(
            "mass", F.sum(col("n") + 1).over(Window.partitionBy("context"))
        )
    )

    # The empty context backs off to a uniform distribution, where every symbol has a count of 1.
    lower_order = symbols.selectExpr(
        "path AS shorter", "n AS shorter_n", "mass AS shorter_mass"
    )
    joined = symbols.filter("depth > 1").join(
        lower_order, _last_symbols("path", "depth - 1") == col("shorter")
    )
    uniform = symbols.filter("depth = 1").withColumns(
        {"shorter_n": lit(1), "shorter_mass": lit(SYMBOLS)}
    )
    exclusion_factor = expr(
        "try_divide(max(shorter_mass), max(shorter_mass) - sum(shorter_n))"
    )
    escape_weight = log10(count("*") / F.max("mass") * exclusion_factor).alias("weight")
    escapes = (
        union_all([joined, uniform]).groupBy("context", "depth").agg(escape_weight)
    )
    trie = union_all(
        [
            symbols.selectExpr("path", "depth", "log10(n / mass) AS weight", "n"),
            escapes.selectExpr(
                f"shiftleft(context, {DIGIT_BITS}) AS path",
                "depth",
                "weight",
                "0L AS n",
            ),
        ]
    )
    return PpmModel(stage(trie), order)


def score_ppm(
    docs: DataFrame, model: PpmModel, max_common: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Return each document's `doc_id`, `document_key`, `n_symbols`, `log10_probability` and code length in `bits`.

    The symbols are the text's bytes plus an end marker, so an empty text has one. A model trained on no data is
    uniform over all symbols. Rows are deduplicated on id and text, and a null id is treated like any other id.
    """
    token_weights = model.trie.filter(
        f"depth = {model.order + 1} AND n > 0"
    ).withColumnRenamed("path", "token")
    totals = sum_weights(
        docs, path_tokens(model.order), token_weights, model.weigh, max_common
    )
    bits = f"total * {-math.log2(10)}D AS bits"
    return totals.selectExpr(
        "key.doc_id", "key", "n_tokens AS n_symbols", "total AS log10_probability", bits
    )
