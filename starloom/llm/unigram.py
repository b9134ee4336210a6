"""A smoothed word unigram model, used as a baseline for evaluating stronger language models."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log10

from starloom.llm.arrays import split_words
from starloom.llm.token_tables import (
    MAX_COMMON_TOKENS,
    Tokenisation,
    count_tokens,
    sum_weights,
)
from starloom.sources.folders import stage

_WORD_TOKENISATION = Tokenisation(split_words, "string")


@dataclass(frozen=True)
class UnigramModel:
    """Word `counts` over `n_texts` texts. Both `n_tokens` and `n_distinct` include the end-of-text token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Train a unigram model by counting words across all rows, with ASCII letters lowercased."""
    counts = stage(count_tokens(docs, _WORD_TOKENISATION))
    n_texts = docs.count()
    n_words, n_distinct = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    return UnigramModel(counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))


def score_unigram(
    docs: DataFrame,
    model: UnigramModel,
    smoothing: float = 0.1,
    max_common: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each document's `doc_id`, `key`, `n_tokens`, `n_known` (in-vocabulary tokens) and `log10_probability`.

    Uses additive smoothing, treating all out-of-vocabulary words as a single unknown token. An empty text is scored as
    just the end-of-text token. Rows are deduplicated by id and text.
    """
    token_table = model.counts.withColumn("weight", log10(col("n") + smoothing))
    doc_totals = sum_weights(
        docs, _WORD_TOKENISATION, token_table, max_common=max_common
    )
    n_words = col("n_tokens")
    n_known = col("n_weighed")
    numerators = (
        col("total")
        + (n_words - n_known) * math.log10(smoothing)
        + math.log10(model.n_texts + smoothing)
    )
    denominator = math.log10(model.n_tokens + smoothing * (model.n_distinct + 1))
    return doc_totals.select(
        "key.doc_id",
        "key",
        (n_words + 1).alias("n_tokens"),
        (n_known + int(model.n_texts > 0)).alias("n_known"),
        (numerators - (n_words + 1) * denominator).alias("log10_probability"),
    )
