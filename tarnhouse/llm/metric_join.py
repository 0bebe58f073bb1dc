"""An exact set similarity self-join, using recursive Voronoi partitioning under the Jaccard distance.

Based on Jacox and Samet, "Metric space similarity joins" (2008). A region that is too large for one task is
partitioned into cells, one per pivot sampled from its sets. Similar sets may lie on opposite sides of a boundary,
so each pair of cells also forms a region containing the sets in the window along their boundary. Regions are split
until they are small enough, and are then joined exactly (:mod:`tarnhouse.llm.voronoi`).

Unrelated texts all have a distance close to 1, so the triangle inequality alone would put nearly every set
into every window. Prefix filtering therefore limits replication to cells that share one of the set's prefix shingles.

Pairs within a cell are compared only in that cell's region. A window therefore has two sides, 1 and -1, and only
pairs across them are compared, so every pair belongs to at most one region. Outside windows, all sets are on side 0.
Regions are processed in batches (waves), so the replicated sets are never all on disk at once.

When only connected components are needed, sets known to be connected form a cluster (``clan``) and are not compared
with each other again. The edges yield the same components as all pairs would, but their number stays linear in the
size of a near-duplicate group.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from tarnhouse.llm import voronoi
from tarnhouse.operators.relational import top_k_per_group
from tarnhouse.operators.skew import HotKeys
from tarnhouse.runtime.scratch import (
    split_by_key_hash,
    materialize,
    materialize_with_metrics,
    materialize_batches,
    release,
)

# The number of shingles and the maximum number of sets joined per task.
REGION_SHINGLES = 2**21
REGION_SETS = 2**9

# A region that retains more than this fraction of its parent's candidate pairs is too dense to split by pivots.
_MAX_SHARE_OF_PARENT = 0.5

# Batch load limit: this multiple of the total load of all sets, or this many full regions, whichever is larger.
_WAVE_COPIES = 1.5
_WAVE_REGIONS = 128

_SIDES = (-1, 0, 1)
_MEMBER_COLUMNS = ["node", "clan", "weight"]


def find_spanning_edges(
    sets: DataFrame, percent: int, capacity: int = REGION_SHINGLES
) -> DataFrame:
    """Materialize enough edges (``a``, ``b``) between sets at least ``percent`` similar to connect all such pairs.

    ``sets`` must be materialized, with a unique ``node`` id, the set's ``size``, and all ``shingles`` it may share
    with other sets, in a consistent global order. ``capacity`` is the number of shingles joined per task.
    """
    return _similarity_join(sets, percent, capacity, spanning=True)


def find_all_edges(
    sets: DataFrame, percent: int, capacity: int = REGION_SHINGLES
) -> DataFrame:
    """Like :func:`find_spanning_edges`, but return each similar pair once, with ``a`` < ``b`` and ``similarity``."""
    return _similarity_join(sets, percent, capacity, spanning=False)


def _similarity_join(
    sets: DataFrame, percent: int, capacity: int, spanning: bool
) -> DataFrame:
    weight = least(
        greatest(size("shingles"), lit(capacity // REGION_SETS)),
        lit(max(1, capacity // 4)),
    )
    members = sets.select(
        lit(0).cast("long").alias("region"),
        lit(0).alias("side"),
        "node",
        col("node").alias("clan"),
        weight.alias("weight"),
        lit(float("inf")).alias("parent_pairs"),
    )
    leaves = []
    cluster_edges = []
    intermediates = []
    leaf_load = 0
    for level in count():
        regions, metrics = _plan_regions(members, capacity)
        if not level:
            max_batch_load = max(
                _WAVE_COPIES * metrics["load"], _WAVE_REGIONS * capacity
            )
        hot_regions = HotKeys.of(regions, "region", counted_in="sets")
        members = hot_regions.join(members.drop("parent_pairs"), regions)
        leaves.append(
            members.filter("plan = 'join'").select("region", "side", *_MEMBER_COLUMNS)
        )
        if metrics["tiled"]:
            leaves.append(
                _tile_dense_regions(members.filter("plan = 'tile'"), capacity)
            )
        leaf_load += metrics["joined"] + metrics["tiled"]
        intermediates.append(regions)
        if not metrics["split"]:
            break
        subregions = []
        for batch in split_by_key_hash(
            members.filter("plan = 'split'"),
            "region",
            math.ceil(metrics["split"] / max_batch_load),
        ):
            assignments = _partition_by_pivots(batch, sets, percent, capacity, level)
            if spanning:
                cluster_edges.append(
                    materialize(
                        assignments.filter("tie != node").select("node", "tie"), "ties"
                    )
                )
            subregions.append(
                _split_into_subregions(
                    (
                        assignments
                        if spanning
                        else assignments.withColumn("clan", col("node"))
                    ),
                    regions,
                    hot_regions,
                )
            )
            release(assignments)
        members = reduce(DataFrame.union, subregions)
        intermediates += subregions

    def join_regions(batch: DataFrame) -> DataFrame:
        sets_by_region = batch.join(sets, "node").groupBy("region")
        edges = sets_by_region.applyInArrow(
            lambda region: voronoi.join_region(region, percent, spanning),
            voronoi.EDGES_SCHEMA,
        )
        return edges.select("a", "b") if spanning else edges

    batches = split_by_key_hash(
        reduce(DataFrame.unionByName, leaves),
        "region",
        math.ceil(leaf_load / max_batch_load),
    )
    first, *rest = map(join_regions, batches)
    materialized = materialize_batches(
        [reduce(DataFrame.union, cluster_edges, first), *rest], "links"
    )
    release(*intermediates, *cluster_edges)
    return materialized


def _plan_regions(members: DataFrame, capacity: int) -> tuple[DataFrame, dict]:
    """Return the regions with candidate ``pairs``, each with its ``load``, largest cluster (``core``) and ``plan``.

    An oversized region is tiled instead of split if the load outside its core or on one side is small, or if
    splitting no longer helps. Also returns the total load to be ``joined``, ``tiled`` and ``split``, including replicas.
    """
    side_loads = array(
        *(
            F.sum(when(col("side") == side, col("weight")).otherwise(0))
            for side in _SIDES
        )
    )
    clusters = members.groupBy("region", "parent_pairs", "clan")
    clusters = clusters.agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("load"),
        side_loads.alias("loads"),
    )
    regions = clusters.groupBy("region").agg(
        F.sum("n").alias("sets"),
        F.sum("load").alias("load"),
        array(*(F.sum(col("loads")[side + 1]) for side in _SIDES)).alias("loads"),
        F.max(struct("load", "clan", "loads")).alias("core"),
        F.min("parent_pairs").alias("parent_pairs"),
    )
    pairs = replicated_load = lit(0)
    for side in _SIDES:
        (outer_load, core_load), (n_outer, n_core) = _side_loads(side), _tile_counts(
            -side, capacity
        )
        pairs += outer_load.cast("double") * sum(_side_loads(-side))
        replicated_load += outer_load * (n_outer + n_core) + core_load * n_outer
    load = col("load")
    min_side_load = array_min(array_remove("loads", 0))
    is_unbalanced = least(load - col("core.load"), min_side_load) <= capacity
    is_dense = col("pairs") > _MAX_SHARE_OF_PARENT * col("parent_pairs")
    regions = (
        regions.withColumn("pairs", pairs)
        .filter("pairs > 0")
        .withColumn(
            "plan",
            when(load <= capacity, "join")
            .when(is_unbalanced | is_dense, "tile")
            .otherwise("split"),
        )
        .drop("parent_pairs")
    )

    def sum_for_plans(column: Column, *plans: str) -> Column:
        return coalesce(F.sum(when(col("plan").isin(*plans), column)), lit(0))

    return materialize_with_metrics(
        regions,
        "regions",
        load=sum_for_plans(load, "join", "tile", "split"),
        joined=sum_for_plans(load, "join"),
        tiled=sum_for_plans(replicated_load, "tile"),
        split=sum_for_plans(load, "split"),
    )


def _partition_by_pivots(
    members: DataFrame, sets: DataFrame, percent: int, capacity: int, level: int
) -> DataFrame:
    """Sample pivots for each region and assign its members to Voronoi cells, in slices of bounded size."""
    n_slices = ceil(2 * col("load") / capacity)
    pivots = top_k_per_group(
        members, ["region"], [xxhash64("node", lit(level))], voronoi.MAX_PIVOTS
    )
    pivots = materialize(pivots.filter(col("place") <= 4 * n_slices), "pivots").join(
        sets, "node"
    )
    pivots = pivots.withColumn(
        "slice", explode(sequence(lit(0).cast("long"), n_slices - 1))
    )
    slices = members.withColumn("slice", pmod(xxhash64("node"), n_slices)).join(
        sets, "node"
    )
    cogrouped = slices.groupBy("region", "slice").cogroup(
        pivots.toDF(*pivots.columns).groupBy("region", "slice")
    )
    assignments = cogrouped.applyInArrow(
        lambda part, pivots: voronoi.assign_cells(part, pivots, percent, level),
        voronoi.CELL_ASSIGNMENT_SCHEMA,
    )
    return materialize(assignments, "placed")


def _split_into_subregions(
    assignments: DataFrame, regions: DataFrame, hot_regions: HotKeys
) -> DataFrame:
    """Build the next level's members: each set goes to its own cell and to the window of each cell it may match in."""
    cell, other_cell = col("cell"), col("other")
    prefix_entries = assignments.select(
        "region",
        "side",
        *_MEMBER_COLUMNS,
        "cell",
        "window",
        explode("prefix").alias("shingle"),
    )
    cross_cell_shingles = prefix_entries.groupBy("region", "shingle").agg(
        bit_or(_bit_mask(cell)).alias("cells"), F.count("*").alias("n")
    )
    cross_cell_shingles = materialize(
        cross_cell_shingles.filter(bit_count("cells") > 1), "straddling"
    )
    hot_shingles = HotKeys.of(cross_cell_shingles, "region", "shingle", counted_in="n")
    candidate_masks = hot_shingles.join(prefix_entries, cross_cell_shingles).groupBy(
        "region", "side", *_MEMBER_COLUMNS, "cell"
    )
    candidate_masks = candidate_masks.agg(
        bit_or(col("window").bitwiseAND(col("cells"))).alias("reach")
    )
    candidate_cells = F.filter(
        sequence(lit(0), lit(voronoi.MAX_PIVOTS - 1)),
        lambda cell_id: bit_get("reach", cell_id) == 1,
    )
    window_members = candidate_masks.select(
        "region",
        "side",
        *_MEMBER_COLUMNS,
        "cell",
        explode(candidate_cells).alias("other"),
    )
    cell_members = assignments.select(
        "region", "side", *_MEMBER_COLUMNS, "cell", cell.alias("other")
    )
    members = hot_regions.join(cell_members.unionByName(window_members), regions)
    members = members.select(
        *_pair_region(cell, other_cell),
        *_MEMBER_COLUMNS,
        col("pairs").alias("parent_pairs"),
    )
    materialized = materialize(members, "members")
    release(cross_cell_shingles)
    return materialized


def _tile_dense_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition dense regions into tiles and create a region per pair of opposing tiles, except core-core pairs."""
    in_core = col("clan") == col("core.clan")
    node_hash = xxhash64("node")
    n_outer, n_core = _tile_counts(col("side"), capacity)
    n_opposite_outer, n_opposite_core = _tile_counts(-col("side"), capacity)
    n_opposite = when(in_core, n_opposite_outer).otherwise(
        n_opposite_outer + n_opposite_core
    )
    tiled = members.filter(n_opposite > 0).select(
        "region",
        "side",
        *_MEMBER_COLUMNS,
        when(in_core, n_outer + pmod(node_hash, n_core))
        .otherwise(pmod(node_hash, n_outer))
        .alias("tile"),
        explode(sequence(lit(0), n_opposite - 1)).alias("other"),
    )
    return tiled.select(*_pair_region(col("tile"), col("other")), *_MEMBER_COLUMNS)


def _side_loads(side: Column | int) -> tuple[Column, Column]:
    """Return the non-core and core loads for one side of a region."""
    core_load = col("core.loads")[side + 1]
    return col("loads")[side + 1] - core_load, core_load


def _tile_counts(side: Column | int, capacity: int) -> list[Column]:
    return [ceil(2 * load / capacity) for load in _side_loads(side)]


def _pair_region(own_id: Column, other_id: Column) -> tuple[Column, Column]:
    """Return the ``region`` id for a pair of cells or tiles, and the member's ``side`` in that region."""
    side = when(col("side") != 0, col("side")).otherwise(
        signum(other_id - own_id).cast("int")
    )
    first = when(side > 0, own_id).otherwise(other_id)
    second = when(side > 0, other_id).otherwise(own_id)
    return xxhash64("region", first, second).alias("region"), side.alias("side")


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
