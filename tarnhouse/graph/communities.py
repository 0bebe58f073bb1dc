"""Communities of high modularity in a network of teams.

A team of n adds 1/(n-1) per work to the tie between every two of its members, so a member's weighted
degree is simply their number of co-written works. As in the Louvain method (Blondel et al., 2008),
whole communities and single members move to where modularity gains most. Instead of forming pairs,
each team invites its members into one of its communities, which keeps a pass linear in the memberships.

Only a team that several communities share can invite anyone. A sweep therefore reads all seats just once, and
goes on with those teams alone. Members stand as numbers meanwhile, in the order of their names.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from tarnhouse.graph.components import name_groups
from tarnhouse.graph.teams import Network
from tarnhouse.operators.skew import HotKeys, with_group_aggregates
from tarnhouse.runtime.scratch import (
    materialize,
    materialize_measured,
    release,
    short_lived_shuffles,
)

# Ties are added up as whole multiples of this fraction, so the order of the rows cannot change a choice.
_TIE_UNITS = 2**20


@dataclass(frozen=True)
class _Division:
    """The stored ``members`` with their ``degree`` and ``label``, and the ``volumes``: each label's sum of degrees.

    ``shares`` has a row for each community in a team of several, with its ``members`` there.
    The ``large`` communities are too much for one task.
    """

    members: DataFrame
    volumes: DataFrame
    large: HotKeys
    shares: DataFrame
    modularity: float

    def release(self) -> None:
        release(self.members, self.volumes, self.shares)


def communities(network: Network, tolerance: float = 0.001) -> DataFrame:
    """Each member (``node``) with their community (``group``, its least member) and its ``group_size``.

    A sweep first merges communities and then lets single members correct their place. Sweeps go on until one
    gains less than ``tolerance`` in modularity. Labels only travel along ties, so unconnected members never
    share one. The result is deterministic.
    """
    with short_lived_shuffles(network.seats.sparkSession):
        names, total_volume = _numbered_members(network)
        if not total_volume:
            return name_groups(names.selectExpr("member AS node", "number AS label"))
        seats = network.seats_of(names.drop("degree")).filter("size > 1")
        seats = materialize(
            seats.selectExpr("team", "number AS member", "works"), "seats"
        )
        alone = names.selectExpr("number AS member", "degree", "number AS label")
        best = _settle(
            alone, Network(seats, HotKeys.of(seats, "member")), total_volume, tolerance
        )
        labels = names.join(
            best.members.selectExpr("member AS number", "label"), "number"
        )
        labels = materialize(
            labels.selectExpr("member AS node", "label"), "communities"
        )
        best.release()
        release(names, seats)
    return name_groups(labels)


def _numbered_members(network: Network) -> tuple[DataFrame, int | None]:
    """Store each ``member`` with their ``degree`` and a ``number`` that sorts as they do, and add up the degrees."""
    degree = F.sum(when(col("size") > 1, col("works")).otherwise(0)).alias("degree")
    ordered = network.seats.groupBy("member").agg(degree).orderBy("member")
    numbered = ordered.withColumn("number", monotonically_increasing_id())
    names, whole = materialize_measured(numbered, "names", volume=F.sum("degree"))
    return names, whole["volume"]


def _settle(
    members: DataFrame, network: Network, total_volume: int, tolerance: float
) -> _Division:
    """The best division that sweeps reach from the members' labels."""
    best = _divide(members, network, total_volume)
    quality = -math.inf
    gain = math.inf
    while gain >= tolerance:
        merged = _merge_communities(best, total_volume)
        swept = _divide(
            _move_members(best, merged, total_volume), network, total_volume
        )
        gain = swept.modularity - quality
        release(merged)
        (best if gain > 0 else swept).release()
        if gain > 0:
            best, quality = swept, swept.modularity
    return best


def _divide(members: DataFrame, network: Network, total_volume: int) -> _Division:
    """Bring the members' labels to their teams, and measure the modularity on the way.

    That is the share of all ties that lie within a community, less the share that chance would put there.
    """
    volumes = materialize(
        members.groupBy("label").agg(F.sum("degree").alias("volume")), "volumes"
    )
    large = HotKeys.of(volumes, "label", counted_in="volume")
    seats = network.seats_of(large.join(members.drop("degree"), volumes)).repartition(
        "team"
    )
    shares = (
        seats.groupBy("team", "works", "label", "volume")
        .agg(collect_list("member").alias("members"), count("*").alias("present"))
        .withColumn("size", F.sum("present").over(Window.partitionBy("team")))
        .withColumn("inviting", _greatest_in_team("volume", "label", "present"))
    )
    present, works = col("present"), col("works")
    surplus = (
        works
        * present
        * ((present - 1) / (col("size") - 1) - col("volume") / total_volume)
    )
    observation = Observation()
    shares = shares.observe(
        observation,
        F.sum(F.round(surplus * _TIE_UNITS).cast("bigint")).alias("surplus"),
    )
    shares = materialize(shares.filter("present < size"), "shares")
    return _Division(
        members,
        volumes,
        large,
        shares,
        observation.get["surplus"] / _TIE_UNITS / total_volume,
    )


def _merge_communities(division: _Division, total_volume: int) -> DataFrame:
    """Let each community join another as a whole. A team invites into its largest community.

    The stored result has each ``label`` with its ``target``, and the target's ``volume`` after all merges.
    """
    ties = (
        division.shares.filter(col("label") != col("inviting.label"))
        .groupBy(
            "label",
            "volume",
            col("inviting.label").alias("target"),
            col("inviting.volume").alias("others"),
        )
        .agg(F.sum(col("present") * _tie(col("inviting.present"))).alias("tie"))
    )
    gain = _gain(col("tie"), col("volume"), col("others"), total_volume)
    moves = (
        ties.filter(gain > 0)
        .groupBy("label")
        .agg(max_by("target", struct(gain, "target")).alias("target"))
    )
    moves = division.volumes.join(moves, "label", "left").withColumn(
        "target", coalesce("target", "label")
    )
    moves = materialize(moves.withColumnRenamed("volume", "weight"), "moves")
    merged = materialize(
        with_group_aggregates(moves, ["target"], volume=F.sum("weight")).drop("weight"),
        "merged",
    )
    release(moves)
    return merged


def _move_members(
    division: _Division, merged: DataFrame, total_volume: int
) -> DataFrame:
    """After the merges, let each member change community. A team invites into the one that holds most of its seats.

    A member's tie to their own community is their whole degree, less what is ``lost`` to others in shared teams.
    """

    def relabelled(rows: DataFrame) -> DataFrame:
        return (
            division.large.join(rows, merged)
            .drop("label")
            .withColumnRenamed("target", "label")
        )

    is_invited = col("label") != col("inviting.label")
    ties = (
        relabelled(division.shares.select("team", "works", "label", "members"))
        .repartition("team")
        .withColumn(
            "present", F.sum(size("members")).over(Window.partitionBy("team", "label"))
        )
        .withColumn("size", F.sum(size("members")).over(Window.partitionBy("team")))
        .withColumn("inviting", _greatest_in_team("present", "volume", "label"))
        .filter("present < size")
        .withColumn("member", explode("members"))
        .withColumn("target", when(is_invited, col("inviting.label")))
        .withColumn("others", when(is_invited, col("inviting.volume")))
        .groupBy("member", "target", "others")
        .agg(
            F.sum(when(is_invited, _tie(col("inviting.present")))).alias("tie"),
            F.sum(col("works") * _TIE_UNITS - _tie(col("present") - 1)).alias("lost"),
        )
    )
    degree = col("degree")
    offer = struct(
        _gain(col("tie"), degree, col("others"), total_volume).alias("gain"), "target"
    )
    choices = (
        relabelled(division.members)
        .join(ties, "member", "left")
        .groupBy("member", "degree", "label", "volume")
    )
    choices = choices.agg(F.max(offer).alias("offer"), F.sum("lost").alias("lost"))
    staying = _gain(
        degree * _TIE_UNITS - zeroifnull("lost"),
        degree,
        col("volume") - degree,
        total_volume,
    )
    label = when(col("offer.gain") > staying, col("offer.target")).otherwise(
        col("label")
    )
    return materialize(
        choices.select("member", "degree", label.alias("label")), "communities"
    )


def _greatest_in_team(*order: str) -> Column:
    """A team is the byline of one work, which bounds the window."""
    return F.max(struct(*order)).over(Window.partitionBy("team"))


def _tie(companions: Column) -> Column:
    """What ties one seat to so many others of its team."""
    return floor(col("works") * companions * _TIE_UNITS / (col("size") - 1))


def _gain(tie: Column, weight: Column, others: Column, total_volume: int) -> Column:
    """By how much the ``tie`` of a unit of this ``weight`` to a volume of ``others`` exceeds chance."""
    return tie / _TIE_UNITS - weight / total_volume * others
