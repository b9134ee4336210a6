"""Deterministic k-means for points with integer `x`, `y` and `z` coordinates.

Integer sums do not depend on the order of addition, so the clusters are independent of partitioning.
Centroids are initialized from a grid summary of bounded size. That leaves only one or two iterations
of Lloyd's algorithm to run over the full dataset, each as a single aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit, shiftright

Point = tuple[float, ...]

AXES = ("x", "y", "z")
_MAX_SEED_CELLS = 20_000
_CELLS_PER_SPAN = 32
_NUM_INITS = 8
_INIT_ITERATIONS = 30


@dataclass(frozen=True)
class Cluster:
    """The count (`size`) and `mean` of the points assigned to the centroid `anchor`."""

    anchor: Point
    mean: Point
    size: int


def nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the index of each point's nearest centroid, or null if there are none. Ties go to the lowest index."""
    if not centroids:
        return lit(None).cast("int")
    scores = ", ".join(
        f"{(x * x + y * y + z * z) / 2}D - (x * {x}D + y * {y}D + z * {z}D)"
        for x, y, z in centroids
    )
    return expr(f"int(array_position(array({scores}), array_min(array({scores})))) - 1")


def _count_and_sum_aggs() -> list[Column]:
    return [count("*").alias("size"), *(F.sum(axis).alias(axis) for axis in AXES)]


def grid_summary(points: DataFrame) -> np.ndarray:
    """Return the point count and coordinate sums per grid cell, coarsening to at most `_MAX_SEED_CELLS` cells."""
    variance = (
        points.selectExpr(" + ".join(f"var_pop({axis})" for axis in AXES)).first()[0]
        or 0
    )
    cell_bits = int(variance**0.5 / _CELLS_PER_SPAN).bit_length()
    while True:
        cell = array(*(shiftright(axis, cell_bits) for axis in AXES)).alias("cell")
        cells = (
            points.groupBy(cell).agg(*_count_and_sum_aggs()).take(_MAX_SEED_CELLS + 1)
        )
        if len(cells) <= _MAX_SEED_CELLS:
            return np.array([totals for _, *totals in sorted(cells)], dtype=float)
        cell_bits += 1


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centroids[None, :, axis]) ** 2
        for axis in range(len(AXES))
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ initialization and Lloyd iterations on the grid summary."""
    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        weighted_sq_dists = weights * ((points - centroids[-1]) ** 2).sum(axis=1)
        sampling_weights = (
            weighted_sq_dists
            if len(centroids) == 1
            else np.minimum(sampling_weights, weighted_sq_dists)
        )
    centroids = np.array(centroids)
    for _ in range(_INIT_ITERATIONS):
        member_weights = (
            np.eye(len(centroids))[
                _squared_distances(points, centroids).argmin(axis=1)
            ].T
            * weights
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        new_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _init_centroids(cells: np.ndarray, k: int) -> list[Point]:
    weights = cells[:, 0]
    cell_means = cells[:, 1:] / cells[:, :1]
    rng = np.random.default_rng(0)
    candidates = (
        _weighted_kmeans(cell_means, weights, k, rng) for _ in range(_NUM_INITS)
    )
    best = min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(cell_means, centroids).min(axis=1),
    )
    return sorted(map(tuple, best.tolist()))


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> list[Cluster]:
    totals = sorted(
        points.groupBy(nearest_centroid(centroids).alias("number"))
        .agg(*_count_and_sum_aggs())
        .collect()
    )
    return [
        Cluster(
            centroids[row.number],
            tuple(row[axis] / row.size for axis in AXES),
            row.size,
        )
        for row in totals
    ]


def fit(points: DataFrame, k: int, tolerance: float = 0.005) -> list[Cluster]:
    """Fit up to `k` clusters to cached `points`, stopping when at most a `tolerance` fraction would be reassigned."""
    cells = grid_summary(points)
    if not len(cells):
        return []
    clusters = _assign_clusters(points, _init_centroids(cells, k))
    while True:
        means = [cluster.mean for cluster in clusters]
        is_reassigned = nearest_centroid(
            [cluster.anchor for cluster in clusters]
        ) != nearest_centroid(means)
        if points.select(avg(is_reassigned.cast("int"))).first()[0] <= tolerance:
            return clusters
        clusters = _assign_clusters(points, means)
