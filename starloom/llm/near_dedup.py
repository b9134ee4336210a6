"""Near-duplicate detection: cluster documents by the weighted Jaccard similarity of their bags of word shingles.

1. Deduplicate identical bags, and split the BagMinHash signatures of the rest into LSH bands.
2. Use the smallest id in each LSH bucket as its pivot, and merge buckets with the same pivot into a candidate group.
   Any two documents that collide in a band share a group.
3. Split the groups into blocks of bounded size. Each task takes two blocks, computes exact intersection sizes with a
   matrix product, and emits at most one edge per document instead of every matching pair.
4. The first pass compares each block with its pivot. This resolves single-block groups and connects a very large set
   of near duplicates in linear time. The second pass compares the clusters still separate in the larger groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr

from starloom.llm.arrays import lengths_to_offsets, list_array, parent_indices
from starloom.llm.bag_minhash import Bags, compute_band_keys
from starloom.llm.documents import broadcast_if_small, filter_documents, select_texts
from starloom.llm.tasks import map_texts
from starloom.operators.components import component_roots
from starloom.operators.skew import salted_join
from starloom.sources.folders import Scratch, stage

# Each document counts as at least this many shingles, so a block's document count is bounded as well as its total length.
MIN_WEIGHT = 1000
_SIGNATURE_SLICE_BYTES = 256 * 1024
_MAX_MATRIX_CELLS = 2**21
_EPSILON = 1e-12


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-deduplication settings. Documents match if their weighted Jaccard similarity is at least `threshold`.

    LSH misses a pair with similarity s with probability (1 - s ** band_slots) ** bands. With the defaults, that is 6 in
    100,000 at 0.8, and 3 in 10 million at 0.85. `block_shingles` bounds memory per task without affecting recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 500_000


def _compute_lsh_buckets(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        bags = Bags.of(batch["text"], config.shingle_words)
        non_empty = bags.sizes > 0
        keys = compute_band_keys(bags, config.bands, config.band_slots)[non_empty]
        buckets = list_array(keys.ravel(), lengths_to_offsets(non_empty * config.bands))
        return [
            batch["doc_id"],
            bags.fingerprints(),
            bags.sizes.clip(MIN_WEIGHT),
            buckets,
        ]

    return map_texts(
        docs,
        hash_batch,
        "doc_id long, bag binary, weight long, buckets array<long>",
        _SIGNATURE_SLICE_BYTES,
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Group documents that share an LSH bucket under its smallest id, the `pivot`, which is also a member."""
    members = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "weight"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    candidates = salted_join(
        members, buckets.filter("pivot < last"), ["bucket"], "inner"
    )
    return candidates.select("pivot", "doc_id", "weight").distinct()


def _intersection_sizes(bags: Bags, cluster_ids: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only entries for bags in different clusters are exact."""
    bag_indices = parent_indices(bags.bounds)
    shingles = pa.array(bags.occurrences()).dictionary_encode().indices.to_numpy()
    shingle_cluster = np.zeros(len(shingles), np.int64)
    shingle_cluster[shingles] = cluster_ids[bag_indices]
    is_shared = np.zeros(len(shingles), bool)
    is_shared[shingles[shingle_cluster[shingles] != cluster_ids[bag_indices]]] = True
    rows = bag_indices[is_shared[shingles]]
    columns = lengths_to_offsets(is_shared)[shingles[is_shared[shingles]]]

    intersections = np.zeros((len(cluster_ids), len(cluster_ids)))
    n_columns = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // len(cluster_ids) + 1
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        has_shingle = np.zeros(
            (len(cluster_ids), min(chunk_width, n_columns - start)), np.float32
        )
        has_shingle[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += has_shingle @ has_shingle.T
    return intersections


def _min_reachable_cluster(
    adjacency: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Return the smallest cluster id in each node's connected component, given a symmetric adjacency matrix."""
    min_ids = cluster_ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.array([unvisited.argmax()])
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            component = np.concatenate([component, frontier])
        min_ids[component] = cluster_ids[component].min()
    return min_ids


def _build_block_pairs(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Hash each group's probes and non-probes into separate blocks, and pair each probe block with every other block."""
    block_counts = members.groupBy("pivot").agg(
        expr(
            f"ceil(sum(IF(is_probe, least(weight, {config.block_shingles}), 0)) / {config.block_shingles}) AS probes"
        ),
        expr(f"ceil(sum(IF(is_probe, 0, weight)) / {config.block_shingles}) AS others"),
    )
    block_expr = "IF(is_probe, pmod(xxhash64(doc_id), probes), probes + pmod(xxhash64(doc_id), others))"
    partners_expr = "array_remove(sequence(0, IF(is_probe, greatest(probes + others, 2), probes) - 1), block)"
    assigned = salted_join(members, block_counts, ["pivot"], "inner").withColumn(
        "block", expr(block_expr)
    )
    paired = assigned.withColumn("partner", explode(expr(partners_expr)))
    return paired.selectExpr(
        "pivot",
        "least(block, partner) AS x",
        "greatest(block, partner) AS y",
        "doc_id",
        "class",
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return edges from `high` to `low` cluster ids that connect each probe to all similar documents in its group."""

    def verify_block_pair(table: pa.Table) -> pa.Table:
        bags = Bags.of(table["text"].combine_chunks(), config.shingle_words)
        cluster_ids = table["class"].to_numpy()
        intersections = _intersection_sizes(bags, cluster_ids)
        unions = np.add.outer(bags.sizes, bags.sizes) - intersections
        min_ids = _min_reachable_cluster(
            intersections > (config.threshold - _EPSILON) * unions, cluster_ids
        )
        return pa.table(
            {
                "high": cluster_ids[min_ids < cluster_ids],
                "low": min_ids[min_ids < cluster_ids],
            }
        )

    block_pairs = (
        _build_block_pairs(members, config)
        .join(texts, "doc_id")
        .groupBy("pivot", "x", "y")
    )
    return block_pairs.applyInArrow(verify_block_pair, "high long, low long").distinct()


def _resolve_clusters(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's cluster id (`class`) with its component root, if it has one."""
    joined = salted_join(df, roots.withColumnRenamed("node", "class"), ["class"])
    return joined.withColumn("class", coalesce("root", "class")).drop("root")


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep groups that span multiple clusters, marking members outside the highest-weight cluster as probes."""
    cluster_weights = members.groupBy("pivot", "class").agg(
        F.sum("weight").alias("weight")
    )
    groups = cluster_weights.groupBy("pivot").agg(
        expr("max(struct(weight, class)).class AS main"), expr("count(*) AS n")
    )
    unresolved = salted_join(members, groups.filter("n > 1"), ["pivot"], "inner")
    return unresolved.selectExpr(
        "pivot", "doc_id", "weight", "class", "class <> main AS is_probe"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Drop members that share too few shingles with other clusters to produce a new edge.

    This runs in linear time and eliminates very large groups of documents that only have a passage in common.
    """

    def extract_shingles(batch: pa.RecordBatch) -> list:
        bags = Bags.of(batch["text"], config.shingle_words)
        return [
            batch["doc_id"],
            batch["class"],
            list_array(bags.occurrences().view(np.int64), bags.bounds),
        ]

    documents = members.select("doc_id", "class").distinct().join(texts, "doc_id")
    bags = scratch.stage(
        map_texts(
            documents, extract_shingles, "doc_id long, class long, shingles array<long>"
        )
    )
    shingles = bags.selectExpr("doc_id", "class", "size(shingles) AS size", "shingles")
    shingles = shingles.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(class) < max(class) AS is_shared"))
        .filter("is_shared")
    )
    counts = (
        salted_join(shingles.drop("class"), shared_shingles, ["shingle"], "inner")
        .groupBy("doc_id", "size")
        .count()
    )
    eligible = counts.filter(col("count") > (config.threshold - _EPSILON) * col("size"))
    return members.join(eligible, "doc_id", "left_semi")


def _find_cluster_roots(
    docs: DataFrame, groups: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Map each matched document (`node`) to the smallest id in its cluster (`root`)."""
    candidate_ids = broadcast_if_small(groups.select("doc_id"))
    texts = scratch.stage(docs.join(candidate_ids, "doc_id", "left_semi"))
    members = groups.withColumns(
        {"class": col("doc_id"), "is_probe": expr("doc_id = pivot")}
    )
    roots = component_roots(_find_verified_edges(members, texts, config), scratch)

    large_groups = (
        groups.groupBy("pivot")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > config.block_shingles)
    )
    members = scratch.stage(
        salted_join(members, large_groups.select("pivot"), ["pivot"], "inner")
    )
    if members.isEmpty():
        return roots
    members = scratch.stage(
        _filter_unresolved_groups(scratch.stage(_resolve_clusters(members, roots)))
    )
    if members.isEmpty():
        return roots
    members = scratch.stage(
        _filter_unresolved_groups(
            scratch.stage(_prune_candidates(members, texts, config, scratch))
        )
    )
    edges = scratch.stage(_find_verified_edges(members, texts, config))
    if edges.isEmpty():
        return roots
    return component_roots(edges.union(roots.select("node", "root")), scratch)


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, the smallest id in its cluster as `class_id`, and whether they are equal as `kept`.

    Case and whitespace are ignored. Texts shorter than one shingle match only if their words are identical, and all
    texts with no words form one cluster. Repeated rows get the same result. A row with a null id cannot be matched, so
    it is kept with a null `class_id`.
    """
    docs = select_texts(docs)
    null_id_rows = docs.filter("doc_id IS NULL").selectExpr("doc_id", "doc_id AS class")
    with Scratch(docs.sparkSession) as scratch:
        hashed = scratch.stage(
            _compute_lsh_buckets(docs.filter("doc_id IS NOT NULL"), config)
        )
        representatives = hashed.groupBy("bag").agg(F.min("doc_id").alias("class"))
        bag_clusters = scratch.stage(
            salted_join(hashed, representatives, ["bag"], "inner").drop("bag")
        )
        groups = scratch.stage(
            _build_candidate_groups(bag_clusters.filter("doc_id = class"))
        )
        clusters = _resolve_clusters(
            bag_clusters.select("doc_id", "class"),
            _find_cluster_roots(docs, groups, config, scratch),
        )
        return stage(
            clusters.unionByName(null_id_rows).selectExpr(
                "doc_id", "class AS class_id", "doc_id <=> class AS kept"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns."""
    return filter_documents(docs, cluster_near_duplicates(docs, config))
