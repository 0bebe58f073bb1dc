"""Breadth-first search over a network of teams."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnhouse.graph.teams import Network
from tarnhouse.operators.relational import union_batches
from tarnhouse.runtime.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    release,
)

# Above this many levels, completed ones are compacted into one table to bound the query plan size on long paths.
LEVELS_PER_PLAN = 32


def distances_from(network: Network, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with their ``distance`` from the nearest source, in hops via shared teams.

    Each iteration writes only newly reached members. Edges are undirected, so a level's neighbours are always
    in the previous, current or next level, which avoids a join against the full visited set.
    Memberships are partitioned once by member and once by team, so an iteration shuffles only its own level.
    """
    num_partitions = max(1, len(network.seats.inputFiles()))
    regular_memberships, hub_memberships = network.hubs.split(
        memberships := network.seats.select("member", "team")
    )
    by_member = regular_memberships.repartition(num_partitions, "member")
    by_team = memberships.repartition(num_partitions, "team")

    def get_neighbours(members: DataFrame) -> DataFrame:
        matched_memberships = by_member.join(
            members.hint("shuffle_hash"), "member", "semi"
        )
        if network.hubs:
            matched_memberships = matched_memberships.union(
                network.hubs.join(hub_memberships, members, "semi")
            )
        teams = matched_memberships.select("team").distinct()
        return (
            by_team.join(teams.hint("shuffle_hash"), "team", "semi")
            .select("member")
            .distinct()
        )

    with cached(by_member), cached(by_team):
        return _breadth_first_search(sources, get_neighbours)


def _breadth_first_search(
    sources: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    frontier = materialize(sources.select("member", lit(0).alias("distance")), "level")
    levels, recently_visited = [frontier], frontier
    for distance in count(1):
        next_frontier = (
            get_neighbours(frontier)
            .join(recently_visited, "member", "anti")
            .withColumn("distance", lit(distance))
        )
        next_frontier, metrics = materialize_with_metrics(
            next_frontier, "level", members=F.count("*")
        )
        levels.append(next_frontier)
        if not metrics["members"]:
            return _union_levels(levels)
        frontier, recently_visited = next_frontier, frontier.union(next_frontier)
        if len(levels) > LEVELS_PER_PLAN:
            levels[:-2] = [_union_levels(levels[:-2])]


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    combined = materialize(union_batches(*levels), "levels")
    release(*levels)
    return combined
