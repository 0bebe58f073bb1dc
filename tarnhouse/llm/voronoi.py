"""Task-level steps of the metric-space similarity join: Voronoi partitioning and exact joins within small regions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.arrays import (
    hash_combine,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    expand_ranges,
)
from tarnhouse.llm.shingles import min_overlap

# A set of cells is stored as a bitmask in a signed 64-bit integer.
MAX_PIVOTS = 63

CELL_ASSIGNMENT_SCHEMA = """
    region BIGINT, side INT, node BIGINT, clan BIGINT, weight INT,
    cell INT, window BIGINT, prefix ARRAY<BIGINT>, tie BIGINT
"""
EDGES_SCHEMA = "a BIGINT, b BIGINT, similarity DOUBLE"

_MIN_CLUSTER_ID = -(2**62)
_ROUNDING_TOLERANCE = 1e-9

# A set-by-shingle matrix counts as dense if at least one in this many entries is set. It is multiplied in column blocks.
_DENSE_CELLS = 32
_BLOCK_COLUMNS = 2**12


@dataclass(frozen=True)
class Sets:
    """Shingle sets with their full ``sizes``. Only shingles that may occur in another set are stored, rarest first."""

    shingles: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Sets":
        return cls(
            *flatten_lists(table["shingles"]), table["size"].to_numpy().astype(np.int64)
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.shingles[self.offsets[row] : self.offsets[row + 1]]

    def prefixes(self, percent: int) -> "Sets":
        """Return each set's rarest shingles for prefix filtering. Sets that are ``percent`` similar share at least one."""
        lengths = np.diff(self.offsets) - min_overlap(self.sizes, percent) + 1
        return Sets(
            self.shingles[expand_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
            lengths,
        )

    def signatures(self, percent: int, seed: int) -> np.ndarray:
        """Return a MinHash of each set's most frequent shingles. Edits add rare ones, so near-duplicates usually match."""
        lengths = min_overlap(self.sizes, percent)
        frequent_shingles = self.shingles[
            expand_ranges(self.offsets[1:] - lengths, lengths)
        ].view(np.uint64)
        return np.minimum.reduceat(
            hash_combine(frequent_shingles, np.uint64(seed)),
            lengths_to_offsets(lengths)[:-1],
        )

    def overlaps(self, pivots: "Sets") -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for every (set, pivot) pair."""
        pivot_shingles, inverse_indices = np.unique(
            pivots.shingles, return_inverse=True
        )
        pivot_masks = np.zeros(len(pivot_shingles), np.int64)
        np.bitwise_or.at(
            pivot_masks,
            inverse_indices,
            np.repeat(1 << np.arange(len(pivots.sizes)), np.diff(pivots.offsets)),
        )
        match_indices = pc.index_in(self.shingles, pa.array(pivot_shingles))
        offsets = np.searchsorted(
            np.flatnonzero(match_indices.is_valid()), self.offsets
        )
        masks = pivot_masks[match_indices.drop_null().to_numpy()]
        intersection = np.column_stack(
            [
                row_sums(masks >> pivot & 1, offsets)
                for pivot in range(len(pivots.sizes))
            ]
        )
        return intersection, self.sizes[:, None] + pivots.sizes - intersection


def assign_cells(
    members: pa.Table, pivots: pa.Table, percent: int, level: int
) -> pa.Table:
    """Assign each member a Voronoi ``cell`` and a ``window`` bitmask of other cells that may contain a similar set.

    Let r be the maximum Jaccard distance between similar sets. A member's signature selects one of the pivots at
    most r / 2 further away than its nearest. Most sets are roughly equidistant from all pivots, so this balances
    the cells while tending to co-locate near-duplicates. By the triangle inequality, a similar set's pivot is then
    at most 2r + r / 2 further from the member than the member's nearest pivot.

    Among pivots within 2r of each other only the first gets a cell, since their windows would cover each other.
    Each member is assigned the oldest cluster (``clan``) among its own and those of the pivots similar to it.
    If that changes its cluster, ``tie`` holds the pivot that links it to the new one.
    """
    pivots = pivots.sort_by("place")
    sets = Sets.of(members)
    pivot_sets = Sets.of(pivots)
    radius = 1 - percent / 100
    intersection, union = pivot_sets.overlaps(pivot_sets)
    cluster_ids, hops = _cluster_pivots(
        pivots["clan"].to_numpy(), 100 * intersection >= percent * union, level
    )
    is_separated = 1 - intersection / union > 2 * radius
    has_cell = np.zeros(len(pivots), bool)
    for pivot in range(len(pivots)):
        has_cell[pivot] = is_separated[pivot, has_cell].all()

    intersection, union = sets.overlaps(pivot_sets)
    distances = np.where(has_cell, 1 - intersection / union, np.inf)
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    hash_priorities = hash_combine(
        sets.signatures(percent, level)[:, None],
        pivots["node"].to_numpy().view(np.uint64),
    ) | np.uint64(1)
    cell = np.where(excess_distances <= radius / 2, hash_priorities, 0).argmax(axis=1)
    window = (
        (excess_distances <= 2.5 * radius + _ROUNDING_TOLERANCE)
        << np.arange(len(pivots))
    ).sum(axis=1) & ~(1 << cell)

    oldest_first = np.lexsort((hops, cluster_ids))
    is_similar = (100 * intersection >= percent * union)[:, oldest_first]
    best_pivot = oldest_first[is_similar.argmax(axis=1)]
    is_reassigned = is_similar.any(axis=1) & (
        cluster_ids[best_pivot] < members["clan"].to_numpy()
    )
    prefixes = sets.prefixes(percent)
    return pa.table(
        {
            "region": members["region"],
            "side": members["side"],
            "node": members["node"],
            "clan": np.where(
                is_reassigned, cluster_ids[best_pivot], members["clan"].to_numpy()
            ),
            "weight": members["weight"],
            "cell": cell.astype(np.int32),
            "window": window,
            "prefix": list_array(prefixes.shingles, prefixes.offsets),
            "tie": pa.array(pivots["node"].to_numpy()[best_pivot], mask=~is_reassigned),
        }
    )


def _cluster_pivots(
    cluster_ids: np.ndarray, is_similar: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the oldest cluster id across similar pivots, and return each pivot's cluster id and hop count.

    An unclustered set uses its node id as its cluster id. Each unclustered pivot first gets a new cluster id.
    These are lower than any node id and increase in creation order.
    """
    cluster_ids = np.minimum(
        cluster_ids, _MIN_CLUSTER_ID + level * MAX_PIVOTS + np.arange(len(cluster_ids))
    )
    hops = np.zeros(len(cluster_ids), np.int64)
    for hop in range(1, len(cluster_ids)):
        propagated_ids = np.where(is_similar, cluster_ids, cluster_ids[:, None]).min(
            axis=1
        )
        hops[propagated_ids < cluster_ids], cluster_ids = hop, propagated_ids
    return cluster_ids, hops


def join_region(members: pa.Table, percent: int, spanning_only: bool) -> pa.Table:
    """Return similar pairs of members from different clusters, as edges ``a`` < ``b`` with their ``similarity``.

    A candidate pair is only compared if one member's ``side`` is the negation of the other's.
    With ``spanning_only``, each edge merges two clusters, so the result is a spanning forest.
    Sets with few unique shingles are processed first, since they are cluster centres and have the most neighbours.
    """
    shingles, offsets = flatten_lists(members["shingles"])
    encoded = pa.array(shingles).dictionary_encode()
    sets = Sets(
        encoded.indices.to_numpy(), offsets, members["size"].to_numpy().astype(np.int64)
    )
    lengths = np.diff(offsets)
    is_candidate = _candidate_pair_mask(sets, percent)

    _, cluster_ids = np.unique(members["clan"].to_numpy(), return_inverse=True)
    is_pending = np.ones(len(members), bool)
    in_set = np.zeros(len(encoded.dictionary), bool)
    nodes = members["node"].to_numpy()
    sides = members["side"].to_numpy()
    edges = []
    for row in np.argsort(sets.sizes - lengths, kind="stable").tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(
            is_candidate[row]
            & is_pending
            & (cluster_ids != cluster_ids[row])
            & (sides == -sides[row])
        )
        if not len(candidates):
            continue
        in_set[sets[row]] = True
        intersection = row_sums(
            in_set[
                sets.shingles[expand_ranges(offsets[candidates], lengths[candidates])]
            ],
            lengths_to_offsets(lengths[candidates]),
        )
        in_set[sets[row]] = False
        union = sets.sizes[row] + sets.sizes[candidates] - intersection
        matches = np.flatnonzero(100 * intersection >= percent * union)
        if spanning_only:
            merged_ids, first_indices = np.unique(
                cluster_ids[candidates[matches]], return_index=True
            )
            cluster_ids[np.isin(cluster_ids, merged_ids)] = cluster_ids[row]
            matches = matches[first_indices]
        matched_nodes = nodes[candidates[matches]]
        edges.append(
            (
                np.minimum(nodes[row], matched_nodes),
                np.maximum(nodes[row], matched_nodes),
                (intersection / union)[matches],
            )
        )
    columns = zip((nodes[:0], nodes[:0], np.empty(0)), *edges, strict=True)
    return pa.table(list(map(np.concatenate, columns)), ["a", "b", "similarity"])


def _candidate_pair_mask(sets: Sets, percent: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that may be similar. Shingles must be numbered from 0.

    Prefix filtering is used by default. Among variants of a single text nearly all prefixes overlap, so for
    dense inputs the intersections are computed by multiplying the set-by-shingle matrix by its transpose.
    """
    n_sets = len(sets.sizes)
    is_shared = np.bincount(sets.shingles) > 1
    if n_sets * is_shared.sum() <= _DENSE_CELLS * len(sets.shingles):
        # Shingles that occur in only one set all map to column 0, which is skipped.
        incidence = np.zeros((n_sets, is_shared.sum() + 1), bool)
        incidence[
            offsets_to_row_indices(sets.offsets),
            (np.cumsum(is_shared) * is_shared)[sets.shingles],
        ] = True
        intersection = np.zeros((n_sets, n_sets), np.int64)
        for start in range(1, incidence.shape[1], _BLOCK_COLUMNS):
            block = incidence[:, start : start + _BLOCK_COLUMNS].astype(np.float32)
            intersection += (block @ block.T).astype(np.int64)
        return 100 * intersection >= percent * (
            sets.sizes[:, None] + sets.sizes - intersection
        )

    prefixes = sets.prefixes(percent)
    postings = offsets_to_row_indices(prefixes.offsets)[np.argsort(prefixes.shingles)]
    posting_counts = np.bincount(prefixes.shingles, minlength=len(is_shared))
    posting_offsets = lengths_to_offsets(posting_counts)
    is_candidate = np.zeros((n_sets, n_sets), bool)
    for row in range(n_sets):
        is_candidate[
            row,
            postings[
                expand_ranges(
                    posting_offsets[prefixes[row]], posting_counts[prefixes[row]]
                )
            ],
        ] = True
    return is_candidate
