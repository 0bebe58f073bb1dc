"""Collaboration networks stored as bipartite team-member graphs instead of pairwise edges.

A work with n authors has n memberships but n(n-1)/2 pairs, and real works can have thousands of authors.
The algorithms in this package therefore pass values from members to teams and back. A team is the byline
of a single work, so it always fits in one task; a member may belong to any number of teams.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tarnhouse.operators.skew import HotKeys
from tarnhouse.runtime.scratch import materialize

_WORD_BITS = 64

# Maximum number of memberships per (team, tile) join key when joining team rosters.
MEMBERSHIPS_PER_TILE = 64


@dataclass(frozen=True)
class Network:
    """A collaboration network represented as team memberships.

    ``seats`` is the membership table: one row per ``team`` and ``member``, with the member's index in the
    team (``seat_no``), the team's ``size`` and its number of ``works``. ``hubs`` holds the hot keys: members
    with too many memberships for one task.
    """

    seats: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, works: DataFrame, members_col: str) -> "Network":
        """Build a network from each work's array of distinct members. Works with the same members share a team."""
        teams = works.groupBy(sort_array(members_col).alias("members")).agg(
            count("*").alias("works")
        )
        # Team ids are unique but non-deterministic, so they are materialized before anything depends on them.
        with_ids = teams.withColumns(
            {"team": monotonically_increasing_id(), "size": array_size("members")}
        )
        memberships = with_ids.select(
            "team", posexplode("members").alias("seat_no", "member"), "size", "works"
        )
        memberships = materialize(memberships, "seats")
        return cls(memberships, HotKeys.of(memberships, "member"))

    def seats_of(self, members: DataFrame) -> DataFrame:
        """Return the memberships of the given members, joined with their other columns on ``member``."""
        return self.hubs.join(self.seats, members)


def count_partners(network: Network) -> DataFrame:
    """Return the exact number of distinct ``partners`` of each ``member``.

    Most members belong to a single team, so their count is derived from the team size without a join.
    """
    home_teams = _assign_home_teams(network)
    multi_team = home_teams.filter("teams > 1").select("member")
    multi_team_counts = (
        _aggregate_neighbour_bitsets(network, home_teams, network.seats_of(multi_team))
        .groupBy("member")
        .agg(F.sum(bit_count("bits")))
    )
    single_team_counts = home_teams.filter("teams = 1").select(
        "member", col("largest.size").cast("bigint")
    )
    return (
        single_team_counts.union(multi_team_counts)
        .toDF("member", "circle")
        .select("member", (col("circle") - 1).alias("partners"))
    )


def build_neighbour_bitsets(network: Network) -> DataFrame:
    """Build a bitset of each ``member`` and their neighbours, stored as ``bits`` keyed by ``home`` and ``word``.

    Each member is assigned one bit, based on their index in their largest (home) team. A team's roster is
    then a few 64-bit words, and a member's neighbourhood is the bitwise OR of their teams' rosters. Members
    of a large recurring collaboration share the same words, so it is never expanded into pairs.
    """
    return _aggregate_neighbour_bitsets(
        network, _assign_home_teams(network), network.seats
    )


def join_team_rosters(memberships: DataFrame, rosters: DataFrame) -> DataFrame:
    """Join each membership to all of its team's roster rows, splitting large teams into tiles to avoid skew."""
    tiles = explode(sequence(lit(0), floor((col("size") - 1) / MEMBERSHIPS_PER_TILE)))
    tiled = memberships.withColumn("tile", floor(col("seat_no") / MEMBERSHIPS_PER_TILE))
    return tiled.join(
        rosters.withColumn("tile", tiles).drop("size").hint("shuffle_hash"),
        ["team", "tile"],
    )


def _assign_home_teams(network: Network) -> DataFrame:
    largest_team = F.max(struct("size", "team", "seat_no")).alias("largest")
    return materialize(
        network.seats.groupBy("member").agg(largest_team, count("*").alias("teams")),
        "homes",
    )


def _aggregate_neighbour_bitsets(
    network: Network, home_teams: DataFrame, memberships: DataFrame
) -> DataFrame:
    member_index = col("largest.seat_no")
    member_bits = home_teams.select(
        "member",
        col("largest.team").alias("home"),
        floor(member_index / _WORD_BITS).alias("word"),
        call_function(
            "shiftleft", lit(1).cast("bigint"), member_index % _WORD_BITS
        ).alias("bits"),
    )
    bitset_union = bit_or("bits").alias("bits")
    rosters = (
        network.seats_of(member_bits)
        .groupBy("team", "size", "home", "word")
        .agg(bitset_union)
    )
    return (
        join_team_rosters(memberships, rosters)
        .groupBy("member", "home", "word")
        .agg(bitset_union)
    )
