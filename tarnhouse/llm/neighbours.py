"""Approximate nearest neighbour search by inner product over a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, each with its own graph
(:mod:`tarnhouse.llm.pruned_graph`). Each block of queries searches every shard, and the top-k results are merged.

Graph search requires a distance metric, so an extra coordinate projects each shard's vectors onto a sphere,
where the nearest vector has the largest inner product. This works best with similar norms, so vectors are
also partitioned by ``octave``, the rounded base-2 logarithm of the norm.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tarnhouse.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    expand_ranges,
)
from tarnhouse.llm.pruned_graph import SEARCH_BATCH_SIZE, Graph, build_graph
from tarnhouse.operators.relational import top_k_per_group
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 8192

_SHARD_KEYS = ["dimensions", "octave", "shard"]
_INDEX_SCHEMA = (
    "dimensions INT, octave INT, shard BIGINT, vec_id BIGINT, embedding {}, "
    "node INT, neighbours ARRAY<INT>, is_entry BOOLEAN"
)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimensions`` for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, empty, all zeros, or contain null or non-finite values.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )


def build_index(
    vectors: DataFrame,
    degree: int = 40,
    width: int = 64,
    alpha: float = 1.2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build and materialize an index of all valid vectors, as a plain table that can be saved for later searches.

    Each row holds a vector, its shard, its ``node`` id in that shard and up to ``degree`` ``neighbours``.
    Neighbours are found by a beam search of the given ``width`` and pruned with factor ``alpha``.
    Identical vectors within a shard share a node. Other input columns are ignored.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    sum_squares = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(x / col("largest"), 2)
    )
    octave = F.round(log2("largest") + log2(sum_squares) / 2).cast("int")
    df = (
        filter_valid_vectors(vectors)
        .withColumn("largest", max_abs)
        .withColumn("octave", octave)
        .drop("largest")
    )
    shard_counts = df.groupBy("dimensions", "octave").agg(
        ceil(count("*") / shard_rows).alias("shards")
    )
    shard_counts, metrics = materialize_with_metrics(
        shard_counts, "shards", shards=F.sum("shards")
    )
    df = df.join(shard_counts, ["dimensions", "octave"]).withColumn(
        "shard", pmod(xxhash64("vec_id"), "shards")
    )
    df = df.select(*_SHARD_KEYS, "vec_id", "embedding")
    shards = df.repartition(
        _task_count(vectors, metrics["shards"] or 1), *_SHARD_KEYS
    ).groupBy(*_SHARD_KEYS)
    schema = _INDEX_SCHEMA.format(vectors.schema["embedding"].dataType.simpleString())
    return materialize(
        shards.applyInArrow(
            lambda shard: _index_shard(shard, degree, width, alpha), schema
        ),
        "index",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    width: int = 128,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each valid query, excluding the query's own ``vec_id``.

    Each row holds the ``query_id``, a 1-based ``rank``, the neighbour's ``vec_id`` and a ``score``, the
    double-precision inner product of the original vectors. Ties are broken by ascending id. Only vectors of the
    same dimension are compared, and a query with fewer than ``k`` candidates returns them all. Duplicate ids are
    deduplicated by keeping the highest score. A larger beam ``width`` improves recall.
    """
    queries, query_metrics = materialize_with_metrics(
        filter_valid_vectors(queries), "queries", rows=count("*")
    )
    shards, index_metrics = materialize_with_metrics(
        index.select(*_SHARD_KEYS).distinct(), "shards", shards=count("*")
    )
    n_blocks = max(1, math.ceil(query_metrics["rows"] / queries_per_block))
    keys = [*_SHARD_KEYS, "block"]
    n_tasks = _task_count(index, n_blocks * max(1, index_metrics["shards"]))
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    query_blocks = (
        queries.withColumn("block", block_id)
        .join(shards, "dimensions")
        .repartition(n_tasks, *keys)
    )
    replicas = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).repartition(n_tasks, *keys)
    candidates = replicas.groupBy(*keys).cogroup(query_blocks.groupBy(*keys))
    candidates = candidates.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(width, k + 1)),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    max_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_k_per_group(
        max_scores, ["query_id"], [desc("score"), asc("vec_id")], k
    )
    return ranked_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _task_count(df: DataFrame, n_groups: int) -> int:
    """Return a task count high enough that shards rarely share a task, since they are small but CPU-intensive."""
    return max(
        2 * n_groups,
        min(8 * n_groups, 8 * df.sparkSession.sparkContext.defaultParallelism),
    )


def _embedding_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        flatten_lists(vectors["embedding"])[0]
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max()
    sq_norms = (vectors**2).sum(axis=1)
    return np.column_stack(
        [vectors / np.sqrt(sq_norms.max()), np.sqrt(1 - sq_norms / sq_norms.max())]
    ).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), [(0, 0), (0, 1)]
    ).astype(np.float32)


def _index_shard(shard: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        _embedding_matrix(shard), axis=0, return_inverse=True
    )
    graph = build_graph(_project_to_unit_sphere(unique_vectors), degree, width, alpha)
    edges = graph.edges[node_ids]
    is_edge = edges < len(unique_vectors)
    return (
        shard.append_column("node", pa.array(node_ids, pa.int32()))
        .append_column(
            "neighbours",
            list_array(edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))),
        )
        .append_column("is_entry", pa.array(np.isin(node_ids, graph.entries)))
    )


def _load_graph(nodes: pa.Table, vectors: np.ndarray) -> Graph:
    neighbours, offsets = flatten_lists(nodes["neighbours"])
    edges = np.full((len(nodes), max(1, np.diff(offsets).max())), len(nodes), np.int32)
    edges[
        offsets_to_row_indices(offsets),
        expand_ranges(np.zeros(len(nodes), np.int64), np.diff(offsets)),
    ] = neighbours
    return Graph(
        _project_to_unit_sphere(vectors),
        edges,
        np.flatnonzero(nodes["is_entry"].to_numpy()).astype(np.int32),
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, width: int
) -> pa.Table:
    """Return one shard's top ``k`` results for each query, reranking the whole beam by exact inner product."""
    query_ids = [np.empty(0, np.int64)]
    vec_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(shard) and len(query_block):
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        shard = shard.filter(
            run_start_mask(shard["node"].to_numpy())
            | run_start_mask(shard["vec_id"].to_numpy())
        )
        ids = shard["vec_id"].to_numpy()
        node_starts = np.flatnonzero(run_start_mask(shard["node"].to_numpy()))
        # Identical vectors at a node tie on score, so only those with the smallest ids can reach the top k.
        candidate_counts = np.minimum(np.diff(node_starts, append=len(ids)), k + 1)
        nodes = shard.take(node_starts)
        vectors = _embedding_matrix(nodes)
        graph = _load_graph(nodes, vectors)
        for start in range(0, len(query_block), SEARCH_BATCH_SIZE):
            batch = query_block.slice(start, SEARCH_BATCH_SIZE)
            queries = _embedding_matrix(batch)
            beams = graph.search(_normalize_queries(queries), width)
            for query_id, query, beam in zip(
                batch["vec_id"].to_numpy(), queries, beams, strict=True
            ):
                beam = beam[beam < len(vectors)]
                candidate_ids = ids[
                    expand_ranges(node_starts[beam], candidate_counts[beam])
                ]
                inner_products = np.repeat(
                    (vectors[beam] * query).sum(axis=1), candidate_counts[beam]
                )
                ranking = np.lexsort((candidate_ids, -inner_products))
                top_k = ranking[candidate_ids[ranking] != query_id][:k]
                query_ids.append(np.full(len(top_k), query_id))
                vec_ids.append(candidate_ids[top_k])
                scores.append(inner_products[top_k])
    columns = {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    return pa.table({name: np.concatenate(parts) for name, parts in columns.items()})
