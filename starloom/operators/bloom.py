"""A distributed Bloom filter stored as a table, so it can be far larger than a single machine's memory.

All bits of a key lie in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). Building is then a `bit_or` per word, and probing is an equi-join on the word index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr

SCHEMA = {
    "word_count": "bigint",
    "page": "bigint",
    "places": "array<tinyint>",
    "words": "array<bigint>",
}

# Two bytes per key gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_WORDS_PER_PAGE = 128


def _word_index(key: str, word_count: int | str) -> Column:
    """Return a key's word index. An empty filter has a null size, so its probes use the raw hash to avoid skew."""
    return expr(f"coalesce(pmod(xxhash64({key}), {word_count}), xxhash64({key}))")


def _bit_mask(key: str) -> Column:
    key_hash = f"xxhash64('bits', {key})"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )


def _build_words(df: DataFrame, key: str, word_count: int) -> DataFrame:
    return df.groupBy(_word_index(key, word_count).alias("number")).agg(
        bit_or(_bit_mask(key)).alias("word")
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, word_count: int
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus any false positives. Broadcasts at most `word_count` rows."""
    words = _build_words(keys_df, key, word_count).toDF("_number", "_word")
    bits_match = col("_word").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    return df.join(
        broadcast(words),
        (_word_index(key, word_count) == col("_number")) & bits_match,
        "left_semi",
    )


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`, sized by the input row count. Each output row is a page of up to 128 words."""
    word_count = df.count() // _KEYS_PER_WORD + 1
    words = _build_words(df, key, word_count)
    pages = words.groupBy(expr(f"number div {_WORDS_PER_PAGE} AS page")).agg(
        expr(
            f"sort_array(collect_list(struct(tinyint(number % {_WORDS_PER_PAGE}) AS place, word))) AS entries"
        )
    )
    return pages.selectExpr(
        f"{word_count}L AS word_count",
        "page",
        "entries.place AS places",
        "entries.word AS words",
    )


def probe_filters(
    df: DataFrame, key: str, pages: DataFrame, filter_id_col: str, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only if the row's key is definitely not in its Bloom filter.

    Expects distinct rows in `df`. `pages` holds a few filters, identified by `filter_id_col` in both DataFrames.
    """
    # One row per filter.
    filter_sizes = pages.groupBy(filter_id_col).agg(
        F.max("word_count").alias("_word_count")
    )
    words = pages.selectExpr(
        filter_id_col, "page", "inline(arrays_zip(places, words))"
    ).selectExpr(
        filter_id_col, f"page * {_WORDS_PER_PAGE} + places AS _number", "words AS _word"
    )
    probes = df.join(broadcast(filter_sizes), filter_id_col, "left").withColumns(
        {"_number": _word_index(key, "_word_count"), "_bits": _bit_mask(key)}
    )
    joined = probes.join(words, ["_number", filter_id_col], "left")
    return joined.select(
        *df.columns, expr("(_word & _bits) <=> _bits").alias(output_col)
    )
