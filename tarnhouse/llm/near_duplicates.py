"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Three lossless steps reduce the input to the similarity join (:mod:`tarnhouse.llm.metric_join`). First, documents
with identical shingle sets are deduplicated into one node. Next, a node is pruned if too many of its smallest
shingle hashes occur in no other document. Finally, the remaining shingles are counted, to drop those unique to one
set and to sort the rest rarest first (:mod:`tarnhouse.llm.shingle_counts`). Large steps run in batches (waves), so
their disk usage does not depend on how much is pruned.

The result is exact, except that shingles are compared by their 64-bit hashes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from tarnhouse.graph.components import connected_components
from tarnhouse.llm.metric_join import (
    REGION_SHINGLES,
    find_all_edges,
    find_spanning_edges,
)
from tarnhouse.llm.shingle_counts import assign_chunks, find_shared_shingles
from tarnhouse.llm.shingles import shingle_set_profile
from tarnhouse.llm.texts import document_key, unique_column_name
from tarnhouse.operators.skew import (
    HotKeys,
    broadcast_if_small,
    fits_broadcast,
    join_skewed,
    with_group_aggregates,
)
from tarnhouse.runtime.scratch import (
    split_by_key_hash,
    materialize,
    materialize_with_metrics,
    materialize_batches,
    release,
    short_lived_shuffles,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# In-memory size of a broadcast row holding a document key and a number.
_KEY_ROW_BYTES = 96

# Each batch shuffles 1 / _WAVES of the corpus's shingles, or the capacity of _WAVE_TASKS tasks, whichever is larger.
_WAVES = 3
_WAVE_TASKS = 8

# Storage cost of a shingle exploded into its own row, relative to an array element.
_ROW_WEIGHT = 2


def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    capacity: int = REGION_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``component_size`` in rows.

    ``text`` is lowercased (A-Z only) and split on ASCII whitespace. Its shingle set holds the distinct n-grams of
    ``words`` words, or a single shingle if the text is shorter. Two documents share an edge if their Jaccard similarity
    is at least ``percent`` percent. Each connected component is identified by its smallest document id.

    A text that is null or has no words has an empty set and forms a singleton component. Every row is a document,
    even if its id is null or duplicated; a component with only null ids has a null id. Other columns are ignored.
    """
    grouped = _with_representatives(docs, words, percent, capacity)
    component_id = _doc_id_from_key(col("leader")).alias("component_id")
    return grouped.select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        component_id,
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row with the smallest id per :func:`near_duplicate_groups` component, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    duplicates = _with_representatives(docs, words, percent, REGION_SHINGLES).filter(
        "component_size > 1"
    )
    duplicates = duplicates.groupBy(
        col("key").alias(key_col), (col("key") == col("leader")).alias("leads")
    ).count()
    duplicates, metrics = materialize_with_metrics(
        duplicates.filter("NOT leads OR count > 1"),
        "copies",
        keys=count("*"),
        leaders=count_if("leads"),
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    key_bytes = metrics["keys"] * _KEY_ROW_BYTES
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select(key_col), key_bytes), key_col, "anti"
    )
    if metrics["leaders"]:
        repeated_representatives = keyed_docs.join(
            broadcast_if_small(duplicates.filter("leads").select(key_col), key_bytes),
            key_col,
            "semi",
        )
        deduplicated = deduplicated.union(
            repeated_representatives.dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    capacity: int = REGION_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all :func:`near_duplicate_groups` edges between distinct sets, and the mapping of documents to sets.

    A set is represented by its smallest id. Edges have ``doc_a``, ``doc_b`` and ``similarity``. The mapping has the
    ``representative`` of each ``doc_id`` with at least one word. A group of n near duplicates has up to n^2 / 2 edges.
    """
    with short_lived_shuffles(docs.sparkSession):
        doc_digests, nodes, sets = _prepare_shingle_sets(docs, words, percent, capacity)
        edges = find_all_edges(sets, percent, capacity)
        release(sets)
    for endpoint in ("a", "b"):
        edges = join_skewed(
            edges,
            nodes.select(
                col("node").alias(endpoint), col("key").alias(f"key_{endpoint}")
            ),
            [endpoint],
        )
    endpoint_ids = _doc_id_from_key(least("key_a", "key_b")).alias(
        "doc_a"
    ), _doc_id_from_key(greatest("key_a", "key_b")).alias("doc_b")
    members = HotKeys.of(nodes, "digest", counted_in="rows").join(
        doc_digests.drop("key", "size"), nodes
    )
    return edges.select(*endpoint_ids, "similarity"), members.select(
        "doc_id", _doc_id_from_key(col("key")).alias("representative")
    )


def _doc_id_from_key(key: Column) -> Column:
    return when(~key["unnamed"], key["number"])


def _with_representatives(
    docs: DataFrame, words: int, percent: int, capacity: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, set ``size``, ``component_size`` and component's minimum key (``leader``)."""
    with short_lived_shuffles(docs.sparkSession):
        doc_digests, nodes, sets = _prepare_shingle_sets(docs, words, percent, capacity)
        edges = find_spanning_edges(sets, percent, capacity)
        representatives = _find_representatives(nodes, edges)
        release(nodes, sets, edges)
    joined = HotKeys.of(representatives, "digest", counted_in="rows").join(
        doc_digests, representatives.drop("rows"), "left"
    )
    return joined.withColumn("leader", coalesce("leader", "key")).fillna(
        1, "component_size"
    )


def _prepare_shingle_sets(
    docs: DataFrame, words: int, percent: int, capacity: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize each row's set ``digest``, one ``node`` per digest, and the candidate sets for the join."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must lie above 0 and up to 100 percent."
        )
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    profiles = texts.select(
        "doc_id", "key", shingle_set_profile(words, percent).alias("profile")
    )
    profiles = profiles.select(
        "doc_id", "key", "profile.*", monotonically_increasing_id().alias("node")
    )
    profiles, corpus_metrics = materialize_with_metrics(
        profiles,
        "profiles",
        shingles=_sum_or_zero("size"),
        heads=_sum_or_zero(size("head")),
    )
    shingles_per_batch = max(
        math.ceil(corpus_metrics["shingles"] / _WAVES), _WAVE_TASKS * capacity
    )
    doc_digests = materialize(
        profiles.select("doc_id", "key", "size", "digest"), "documents"
    )
    first_profile = F.min(struct("key", "node", "size", "max_private")).alias("first")
    nodes = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(first_profile, count("*").alias("rows"))
    )
    nodes = materialize(nodes.select("digest", "first.*", "rows"), "nodes")
    candidates, candidate_metrics = _find_candidate_sets(
        nodes,
        profiles,
        math.ceil(_ROW_WEIGHT * corpus_metrics["heads"] / shingles_per_batch),
    )
    release(profiles)

    # If the candidate keys are too large to broadcast, the join has to shuffle all texts.
    key_bytes = candidate_metrics["rows"] * _KEY_ROW_BYTES
    shuffled_shingles = (
        candidate_metrics["shingles"]
        if fits_broadcast(key_bytes)
        else corpus_metrics["shingles"]
    )
    candidate_keys = broadcast_if_small(candidates.select("key", "node"), key_bytes)
    batches = split_by_key_hash(
        texts.drop("doc_id"), "key", math.ceil(shuffled_shingles / shingles_per_batch)
    )
    chunks = materialize_batches(
        [
            assign_chunks(batch.join(candidate_keys, "key").dropDuplicates(["key"]))
            for batch in batches
        ],
        "texts",
    )
    sets = find_shared_shingles(
        chunks,
        words,
        percent,
        candidate_metrics["shingles"],
        math.ceil(capacity / 2),
        shingles_per_batch,
    )
    release(candidates, chunks)
    return doc_digests, nodes, sets


def _find_candidate_sets(
    nodes: DataFrame, profiles: DataFrame, n_waves: int
) -> tuple[DataFrame, dict]:
    """Materialize the sets whose ``head`` shingles do not rule out a match, with ``rows`` and ``shingles`` counts."""

    def count_unshared_shingles(entries: DataFrame) -> DataFrame:
        doc_frequencies = entries.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("node").alias("node")
        )
        return doc_frequencies.filter("holders = 1").groupBy("node").count()

    batches = split_by_key_hash(
        profiles.select("node", explode("head").alias("shingle")), "shingle", n_waves
    )
    partial_counts = materialize_batches(
        [count_unshared_shingles(batch) for batch in batches], "private"
    )
    unshared_counts = partial_counts.groupBy("node").agg(
        F.sum("count").alias("private")
    )
    candidates = nodes.join(unshared_counts, "node", "left").filter(
        zeroifnull("private") <= col("max_private")
    )
    candidates = candidates.select("key", "node", "size")
    result = materialize_with_metrics(
        candidates, "suspects", rows=count("*"), shingles=_sum_or_zero("size")
    )
    release(partial_counts)
    return result


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _find_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize each ``digest`` in a multi-row component, with its ``rows``, ``leader`` and ``component_size``."""
    components = connected_components(edges).select("node", "group")
    grouped = nodes.join(components, "node", "left").filter(
        col("group").isNotNull() | (col("rows") > 1)
    )
    grouped = materialize(
        grouped.withColumn("group", coalesce("group", "node")), "grouped"
    )
    representatives = with_group_aggregates(
        grouped, ["group"], leader=F.min("key"), component_size=F.sum("rows")
    )
    materialized = materialize(
        representatives.select("digest", "rows", "leader", "component_size"), "leaders"
    )
    release(grouped)
    return materialized
