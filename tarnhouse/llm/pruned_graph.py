"""A navigable directed graph over one shard of vectors, built by robust pruning.

Based on Subramanya et al., "DiskANN" (2019). Each point is used as a query to find its candidate neighbours.
Pruning repeatedly selects the nearest candidate and drops all candidates that are at least ``alpha`` times closer
to it than to the point. This leaves edges in diverse directions, including some long-range ones.

Searches are vectorized, with one array row per query. In a graph of ``n`` points, node id ``n`` is the
sentinel for a missing node.
"""

from dataclasses import dataclass

import numpy as np

from tarnhouse.llm.arrays import run_start_mask

SEARCH_BATCH_SIZE = 256

_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 8

# Each beam slot bit-packs a distance, a node id and an expanded flag, so sorting the slots orders them by distance.
_EXPANDED_FLAG = np.uint64(1)
_NODE_MASK = np.uint64(2**31 - 1)


@dataclass(frozen=True)
class Graph:
    """A graph over ``points`` with one adjacency row each in ``edges``. All points are reachable from ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found by beam search for each query, sorted by distance.

        A search ends once every node in its beam has been expanded.
        """
        sentinel = len(self.points)
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), sentinel + 1), bool)
        visited[:, sentinel] = True
        empty_slot = (
            _encode_beam_slots(np.float32([np.inf]), np.array([sentinel]))[0]
            | _EXPANDED_FLAG
        )
        beams = np.full((len(queries), width), empty_slot)
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(active):
            candidates.sort(axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_indices = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            visited[query_indices, nodes] = True
            slots = np.full(candidates.shape, empty_slot)
            slots[is_new] = _encode_beam_slots(
                _squared_distances(self.points, nodes, queries, query_indices), nodes
            )

            beam = np.sort(np.concatenate([beams[active], slots], axis=1), axis=1)[
                :, :width
            ]
            is_unexpanded = beam & _EXPANDED_FLAG == 0
            expansion_rank = np.cumsum(is_unexpanded, axis=1)
            row, slot = np.nonzero(
                is_unexpanded & (expansion_rank <= _EXPANSIONS_PER_STEP)
            )
            beam[row, slot] |= _EXPANDED_FLAG
            beams[active] = beam
            candidates = np.full(
                (len(active), _EXPANSIONS_PER_STEP, self.edges.shape[1]),
                sentinel,
                np.int32,
            )
            candidates[row, expansion_rank[row, slot] - 1] = self.edges[
                _decode_node_ids(beam[row, slot])
            ]
            is_running = expansion_rank[:, -1] > 0
            active, candidates = (
                active[is_running],
                candidates.reshape(len(active), -1)[is_running],
            )
        return _decode_node_ids(beams)


def build_graph(points: np.ndarray, degree: int, width: int, alpha: float) -> Graph:
    """Build a graph by inserting distinct points in seeded random order, in batches small relative to the graph."""
    sentinel = len(points)
    order = np.random.default_rng(0).permutation(sentinel).astype(np.int32)
    # Allocate twice the degree so that reverse edges can accumulate before a node has to be pruned again.
    edges = np.full((sentinel, 2 * degree), sentinel, np.int32)
    n_inserted = 1
    while n_inserted < sentinel:
        batch = order[
            n_inserted : n_inserted + min(SEARCH_BATCH_SIZE, 1 + n_inserted // 8)
        ]
        candidates = Graph(
            points, edges, order[: min(n_inserted, _ENTRY_POINTS)]
        ).search(points[batch], width)
        edges[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)
        _add_reverse_edges(points, edges, batch, alpha)
        n_inserted += len(batch)
    edges = robust_prune(points, np.arange(sentinel), edges, degree, alpha)
    return Graph(points, edges, _ensure_reachability(edges, order[:_ENTRY_POINTS]))


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than to the node.
    """
    sentinel = len(points)
    neighbours = np.full((len(nodes), degree), sentinel, np.int32)
    for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        candidate_ids = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        deltas = (
            points.take(candidate_ids, axis=0, mode="clip") - points[nodes[batch], None]
        )
        inner_products = deltas @ deltas.transpose(0, 2, 1)
        sq_dists = inner_products.diagonal(axis1=1, axis2=2).copy()
        remaining = np.where(candidate_ids == sentinel, np.inf, sq_dists)
        for i in range(degree):
            nearest = remaining.argmin(axis=1)
            neighbours[batch, i] = np.where(
                np.isfinite(remaining[rows, nearest]),
                candidate_ids[rows, nearest],
                sentinel,
            )
            sq_dists_to_nearest = (
                sq_dists
                + sq_dists[rows, nearest, None]
                - 2 * inner_products[rows, nearest]
            )
            remaining[alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    """Add reverse edges to newly inserted nodes, and prune any adjacency lists that exceed their capacity."""
    sentinel, capacity = len(points), edges.shape[1]
    row, slot = np.nonzero(edges[batch] != sentinel)
    targets = edges[batch[row], slot]
    target_order = np.argsort(targets, kind="stable")
    targets = targets[target_order]
    sources = batch[row[target_order]]
    is_group_start = run_start_mask(targets)
    nodes = targets[is_group_start]
    group_indices = np.cumsum(is_group_start) - 1
    rank_in_group = (
        np.arange(len(targets)) - np.flatnonzero(is_group_start)[group_indices]
    )
    reverse_edges = np.full((len(nodes), rank_in_group.max() + 1), sentinel, np.int32)
    reverse_edges[group_indices, rank_in_group] = sources

    merged = np.sort(np.concatenate([edges[nodes], reverse_edges], axis=1), axis=1)
    overflow = merged[:, capacity] != sentinel
    edges[nodes] = np.where(overflow[:, None], sentinel, merged[:, :capacity])
    edges[nodes[overflow], : capacity // 2] = robust_prune(
        points, nodes[overflow], merged[overflow], capacity // 2, alpha
    )


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Add entry points until every node is reachable."""
    visited = np.arange(len(edges) + 1) == len(edges)
    frontier = entries
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
        if visited.all():
            return entries
        frontier = np.array([visited.argmin()], np.int32)
        entries = np.append(entries, frontier)


def _squared_distances(
    points: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute the squared distance of each (node, query) pair, in chunks that fit in the CPU cache."""
    distances = np.empty(len(nodes), np.float32)
    chunk_size = 1 + 2**16 // points.shape[1]
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        deltas = points.take(nodes[chunk], axis=0)
        deltas -= queries.take(query_indices[chunk], axis=0)
        distances[chunk] = np.einsum("ij,ij->i", deltas, deltas)
    return distances


def _encode_beam_slots(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return distances.view(np.uint32).astype(np.uint64) << np.uint64(32) | nodes.astype(
        np.uint64
    ) << np.uint64(1)


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots >> np.uint64(1) & _NODE_MASK).astype(np.int32)
