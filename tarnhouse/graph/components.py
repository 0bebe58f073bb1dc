"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each iteration
merges every node into its neighbour with the lowest random priority. This shrinks the graph by a constant
factor, so even a long path converges in O(log n) iterations. Here each task first computes local components
within bounded chunks of its partition, so labels propagate much further than one hop per iteration.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, struct

from tarnhouse.operators.skew import join_skewed, with_group_aggregates
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics, release

# Number of Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component (``group``, identified by its minimum node) and ``group_size``.

    ``edges`` must have two columns, both strings or both integers. Pass isolated nodes as self-loops.
    """
    edges = edges.toDF("a", "b")
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    for seed in count():
        forest = edges.mapInPandas(
            partial(_find_local_roots, seed=seed),
            f"node {node_type}, root {node_type}, priority BIGINT",
        )
        forest = materialize(forest, "forest")
        release(edges)
        parents = forest.groupBy("node").agg(
            min_by("root", struct("priority", "root")).alias("label"),
            (F.min("root") != F.max("root")).alias("is_bridge"),
        )
        parents, metrics = materialize_with_metrics(
            parents, "parents", bridges=count_if("is_bridge")
        )
        levels.append(parents.drop("is_bridge"))
        if not metrics["bridges"]:
            release(forest)
            return canonicalize_labels(_resolve_labels(levels))
        edges = materialize(_contract_graph(forest, parents), "edges")
        release(forest)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace the arbitrary ``label`` of each ``node`` with ``group`` (that label's minimum node) and ``group_size``."""
    return with_group_aggregates(
        labels, ["label"], group=F.min("node"), group_size=F.count("*")
    ).drop("label")


def _contract_graph(forest: DataFrame, parents: DataFrame) -> DataFrame:
    """Build the next iteration's edges: for each node in multiple trees, connect its label to the other roots."""
    edges = forest.join(parents.where("is_bridge"), "node").where(
        col("label") != col("root")
    )
    return edges.select(col("label").alias("a"), col("root").alias("b")).distinct()


def _resolve_labels(levels: list[DataFrame]) -> DataFrame:
    """Map each original node to its final label by joining back through the contraction levels."""
    labels = levels[-1]
    for parents in reversed(levels[:-1]):
        joined = join_skewed(parents, labels.toDF("label", "final"), ["label"], "left")
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label")), "labels"
        )
    return labels


def _find_local_roots(
    batches: Iterable[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """For each chunk of edges, map every node to the lowest-priority node in its local component."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        priorities = pd.util.hash_array(
            nodes.astype(object), hash_key=f"{seed:016d}", categorize=False
        ).view(np.int64)
        priority_order = np.argsort(priorities, kind="stable")
        src, dst = np.split(np.argsort(priority_order)[codes], 2)
        roots = priority_order[_min_connected_node(src, dst, len(nodes))]
        yield pd.DataFrame(
            {
                "node": nodes[priority_order],
                "root": nodes[roots],
                "priority": priorities[roots],
            }
        )


def _min_connected_node(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Map nodes 0 to ``node_count - 1`` to the minimum node in their component, given edges from ``src`` to ``dst``."""
    parent = np.arange(node_count)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
