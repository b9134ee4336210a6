"""Similarity self-join: find all text pairs in a block within edit distance 2, without a cross join.

Texts are deduplicated first. Two methods then generate candidate pairs, both without false negatives:

1. Segment matching (Li et al., "Pass-Join", VLDB 2011). Two edits leave at least one of a text's three segments
   unchanged and shift it only slightly, so each text probes a segment index with twelve of its substrings.
   This is sufficient unless it hits a hot segment, one shared by at least `CROWD` texts.
2. Deletion variants (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Texts within two edits
   become equal after deleting at most two characters from each. Texts that hit a hot segment are joined on these
   variants, which costs more per text but only pairs texts within four edits, however common the segment is.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
)

from starloom.operators.skew import salted_join, salt_bucket_count
from starloom.sources.folders import Scratch

MAX_EDITS = 2
CROWD = 64

# Each entry is (this text's length minus the indexed text's, segment index in the indexed text, position shift).
_INDEX_SEGMENTS = [(0, segment_index, 0) for segment_index in range(3)]
_PROBE_SEGMENTS = [
    (length_diff, segment_index, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment_index, shifts in enumerate(
        ([0], range(length_diff - 1, 2), [length_diff])
    )
    for shift in shifts
]


def _explode_segment_hashes(
    texts: DataFrame, segments: Iterable[tuple[int, int, int]]
) -> DataFrame:
    def segment_hash_sql(length_diff: int, segment_index: int, shift: int) -> str:
        length = f"(size - {length_diff})"
        start = f"{length} * {segment_index} div 3"
        end = f"{length} * {segment_index + 1} div 3"
        return f"xxhash64(block_hash, {length}, {segment_index}, substr(text, {start} + {shift + 1}, {end} - {start}))"

    with_length = texts.selectExpr(
        "text_id", "text", "length(text) AS size", "xxhash64(block) AS block_hash"
    )
    hashes_sql = ", ".join(segment_hash_sql(*segment) for segment in segments)
    return with_length.selectExpr(
        "text_id", "text", f"explode(array({hashes_sql})) AS piece"
    )


def _match_by_segments(texts: DataFrame) -> DataFrame:
    """Match each text to similar `partner` texts by segment. A null `partner` marks a hit on a hot segment."""
    row_number = F.row_number().over(Window.partitionBy("piece").orderBy("text_id"))
    capped_index = (
        _explode_segment_hashes(texts, _INDEX_SEGMENTS)
        .withColumn("place", row_number)
        .filter(col("place") <= CROWD)
    )
    postings = expr(
        f"IF(count(*) < {CROWD}, collect_list(struct(text_id, text)), NULL) AS owners"
    )
    hits = salted_join(
        _explode_segment_hashes(texts, _PROBE_SEGMENTS),
        capped_index.groupBy("piece").agg(postings),
        ["piece"],
        "inner",
    )
    # Texts of equal length match in both directions, so compute the distance for only one of them.
    should_compare = "(partner < text_id OR length(partner_text) < length(text))"
    is_match = f"{should_compare} AND levenshtein(text, partner_text, {MAX_EDITS}) >= 0"
    candidates = hits.selectExpr(
        "text_id", "text", "inline_outer(owners) AS (partner, partner_text)"
    )
    return (
        candidates.filter(f"partner IS NULL OR {is_match}")
        .select("text_id", "partner")
        .distinct()
    )


def _expand_deletion_variants(df: DataFrame) -> DataFrame:
    """Emit each `text` and its single-character deletions from `start` onward, one per run of repeated characters."""
    positions = df.selectExpr(
        "*", "explode(sequence(start, length(text) + 1)) AS place"
    )
    run_starts = positions.filter(
        "place = start OR substr(text, place, 1) <> substr(text, place - 1, 1)"
    )
    return run_starts.selectExpr(
        "text_id", "block_hash", "overlay(text, '', place, 1) AS text", "place AS start"
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "block" else f"{name}_{side}" for name in df.columns)
    )


def _match_by_deletion_variants(texts: DataFrame) -> DataFrame:
    repartitioned = texts.repartition(salt_bucket_count(texts.sparkSession), "text_id")
    originals = repartitioned.selectExpr(
        "text_id", "xxhash64(block) AS block_hash", "text", "1 AS start"
    )
    variants = _expand_deletion_variants(
        _expand_deletion_variants(originals)
    ).selectExpr("text_id", "xxhash64(block_hash, text) AS variant")
    # Force a sort-merge join: Spark's size estimate misses the hundreds of variants per text, so it might broadcast.
    left = _suffix_columns(variants, "a").hint("merge")
    right = _suffix_columns(variants, "b")
    return left.join(
        right, expr("variant_a = variant_b AND text_id_a < text_id_b")
    ).select("text_id_a", "text_id_b")


def _find_similar_texts(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pairs of distinct texts in the same block within `MAX_EDITS`, with their `edit_distance`."""
    segment_matches = scratch.stage(_match_by_segments(texts))
    hot_segment_texts = texts.join(
        segment_matches.filter("partner IS NULL"), "text_id", "left_semi"
    )
    segment_pairs = segment_matches.dropna().selectExpr(
        "least(text_id, partner)", "greatest(text_id, partner)"
    )
    candidates = (
        _match_by_deletion_variants(hot_segment_texts).union(segment_pairs).distinct()
    )
    pairs = candidates.join(_suffix_columns(texts, "a"), "text_id_a").join(
        _suffix_columns(texts, "b"), ["text_id_b", "block"]
    )
    return pairs.withColumn("edit_distance", levenshtein("text_a", "text_b")).filter(
        f"edit_distance <= {MAX_EDITS}"
    )


def find_similar_pairs(items: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pairs of `items` in the same `block` whose `text` values are within edit distance 2.

    Each item must have a unique `id`. Each pair appears once, with `edit_distance` and the columns of both
    items suffixed `_a` and `_b`. Items with the same text are salted into at most `salt_bucket_count` buckets
    to spread pair generation across tasks.
    """
    items = scratch.stage(
        items.withColumn(
            "tile", pmod(F.hash("id"), lit(salt_bucket_count(items.sparkSession)))
        )
    )
    distinct_texts = items.groupBy("text", "block").agg(
        count("*").alias("items"), collect_set("tile").alias("tiles")
    )
    texts = scratch.stage(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )

    exact_matches = texts.filter("items > 1").selectExpr(
        "block",
        "text AS text_a",
        "text AS text_b",
        "tiles AS tiles_a",
        "tiles AS tiles_b",
        "0 AS edit_distance",
    )
    pairs = exact_matches.unionByName(
        _find_similar_texts(texts, scratch).select(exact_matches.columns)
    )
    for side in ("a", "b"):
        salted = pairs.withColumn(f"tile_{side}", explode(f"tiles_{side}")).drop(
            f"tiles_{side}"
        )
        pairs = salted.join(
            _suffix_columns(items, side), [f"text_{side}", "block", f"tile_{side}"]
        ).drop(f"tile_{side}")
    return pairs.filter("edit_distance > 0 OR id_a < id_b")
