"""Deterministic k-means whose result is independent of partitioning.

Centroids are initialized with k-means++, using a hash of each row's key as the source of randomness, and sums use
exact decimal arithmetic. All initializations run together, so each iteration is a single pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    explode,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tarnhouse.functions.arrays import constant_array

_EXACT_DECIMAL_TYPE = "decimal(38, 9)"


def fit_centroids(
    df: DataFrame,
    key_columns: Sequence[str],
    k: int,
    starts: int,
    tolerance: float = 0.001,
) -> np.ndarray:
    """Return the lowest-cost ``k`` centroids for the ``point`` column, which must have at least ``k`` distinct values.

    Iteration stops once none of the ``starts`` runs reduces its cost by more than the relative ``tolerance``.
    """
    replicated = df.withColumn("start", explode(sequence(lit(0), lit(starts - 1))))
    centroids = _init_centroids(replicated, key_columns, k, starts)
    costs = np.full(starts, np.inf)
    while True:
        sum_exprs = [
            F.sum(col("point")[axis].cast(_EXACT_DECIMAL_TYPE))
            for axis in range(centroids.shape[2])
        ]
        assigned = replicated.withColumn(
            "nearest", _find_nearest_centroid(constant_array(centroids)[col("start")])
        )
        by_cluster = assigned.groupBy("start", "nearest.cluster")
        previous_costs, costs = costs, np.zeros(starts)
        for start, cluster, size, cost, *coordinate_sums in sorted(
            by_cluster.agg(
                count("*"),
                F.sum(col("nearest.distance").cast(_EXACT_DECIMAL_TYPE)),
                *sum_exprs
            ).collect()
        ):
            centroids[start, cluster] = np.array(coordinate_sums, float) / size
            costs[start] += float(cost)
        if (costs >= (1 - tolerance) * previous_costs).all():
            return centroids[costs.argmin()]


def nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to the ``point`` column."""
    return _find_nearest_centroid(constant_array(centroids))["cluster"]


def _init_centroids(
    replicated: DataFrame, key_columns: Sequence[str], k: int, starts: int
) -> np.ndarray:
    """Sample initial centroids with k-means++, weighting rows by squared distance to the nearest centroid chosen so far."""
    centroids: list[list[list[float]]] = [[] for _ in range(starts)]
    for index in range(k):
        weight = (
            _find_nearest_centroid(constant_array(np.array(centroids))[col("start")])[
                "distance"
            ]
            if index
            else lit(1.0)
        )
        uniform = (
            shiftrightunsigned(xxhash64(*key_columns, "start", lit(index)), 12) + 0.5
        ) / 2.0**52
        sampled_points = replicated.groupBy("start").agg(
            F.max(struct(weight / -log(uniform), "point"))["point"]
        )
        for start, point in sampled_points.collect():
            centroids[start].append(point)
    return np.array(centroids)


def _find_nearest_centroid(centroids: Column) -> Column:
    def build_distance_struct(centroid: Column, cluster: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), cluster.alias("cluster"))

    return array_min(transform(centroids, build_distance_struct))
