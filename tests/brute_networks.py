"""Brute-force reference implementations of the graph algorithms, using explicit pairwise edges."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from tarnhouse.queries.expected import load_expected_sql
from tests.support import connect_duckdb


def load_teams(data_dir: str, column: str) -> list[list[str]]:
    source_sql = f"({load_expected_sql('authorship_rows')}) WHERE {column} IS NOT NULL"
    teams = connect_duckdb(data_dir).sql(
        f"SELECT list(DISTINCT {column}) FROM {source_sql} GROUP BY work_id"
    )
    return [team for (team,) in teams.fetchall()]


def build_adjacency(teams) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for team in teams:
        for node in team:
            adjacency[node] |= set(team) - {node}
    return dict(adjacency)


def compute_hop_distances(
    source: str, adjacency: dict[str, set[str]]
) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_connected_components(teams) -> list[tuple[str, str, int]]:
    adjacency, component_by_node = build_adjacency(teams), {}
    for node in adjacency:
        if node not in component_by_node:
            component = compute_hop_distances(node, adjacency)
            component_by_node |= dict.fromkeys(
                component, (min(component), len(component))
            )
    return [(node, *component) for node, component in component_by_node.items()]


def compute_pagerank(teams) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(build_adjacency(teams))}
    n = len(node_index)
    weights = np.zeros((n, n))
    for team in teams:
        for a, b in permutations(team, 2):
            weights[node_index[a], node_index[b]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            node_index,
            np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15) / n),
            strict=True,
        )
    )


def modularity(teams, community: dict[str, str]) -> float:
    internal_weight, volumes = 0.0, Counter()
    for team in teams:
        for a, b in permutations(team, 2):
            volumes[community[a]] += 1 / (len(team) - 1)
            internal_weight += (community[a] == community[b]) / (len(team) - 1)
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
