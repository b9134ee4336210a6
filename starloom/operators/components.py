"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of steps grows with the logarithm of a component's size rather than with its diameter, and no step
increases the edge count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.skew import salted_join, salt_bucket_count
from starloom.sources.folders import Scratch

_MIN_HUB_DEGREE = 100


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _with_min_neighbour(edges: DataFrame, hubs: Sequence[int]) -> DataFrame:
    return salted_join(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("smallest")),
        ["node"],
        "inner",
        hubs,
    )


def _large_star(edges: DataFrame, hubs: Sequence[int]) -> DataFrame:
    """Attach each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges), hubs)
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS high", "least(node, smallest) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame, hubs: Sequence[int]) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_neighbour(
        edges.selectExpr("high AS node", "low AS other"), hubs
    )
    return neighbours.selectExpr(
        "IF(other = smallest, node, other) AS high", "smallest AS low"
    ).distinct()


def _check_convergence(edges: DataFrame) -> tuple[bool, list[int]]:
    """Return whether every component is a star around its smallest node, and the hashes of high-degree nodes (hubs)."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("any(other < node) AS is_high"))
    )
    total_degree = 2 * edges.count()
    hub_threshold = max(
        _MIN_HUB_DEGREE,
        total_degree // salt_bucket_count(edges.sparkSession, total_degree),
    )
    # Fewer than `salt_bucket_count` nodes can exceed this share of the total degree, which bounds the collected list.
    hubs_expr = f"collect_list(IF(degree > {hub_threshold}, xxhash64(node), NULL))"
    return nodes.selectExpr("count_if(is_high AND degree > 1) = 0", hubs_expr).first()


def component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Input edges must have `high` > `low`.

    Root nodes are omitted from the output. Each iteration is staged in `scratch` to truncate the query plan.
    """
    while True:
        edges = scratch.stage(edges)
        converged, hubs = _check_convergence(edges)
        if converged:
            return edges.selectExpr("high AS node", "low AS root")
        # Large-star never increases a node's number of smaller neighbours, so both steps can use the same hubs.
        edges = _small_star(_large_star(edges, hubs), hubs)
