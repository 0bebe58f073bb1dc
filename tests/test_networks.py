"""Test the graph algorithms against brute-force implementations that use explicit edges."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from tarnhouse.graph import distances, networks
from tarnhouse.graph.communities import detect_communities
from tarnhouse.graph.components import connected_components
from tarnhouse.graph.teams import Network
from tarnhouse.graph.ties import generate_member_pairs
from tarnhouse.queries import works
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings
from tarnhouse.sources.raw_tables import read_raw_table
from tests.brute_networks import (
    find_connected_components,
    modularity,
    compute_pagerank,
    build_adjacency,
    compute_hop_distances,
    load_teams,
)
from tests.rows import make_authorship, make_feed_record, create_raw_df
from tests.support import assert_same_rows, disk_traffic, on_all_tables


@on_all_tables
def test_coauthor_components(spark, data_dir):
    assert_same_rows(
        works.coauthor_components(spark, data_dir),
        find_connected_components(load_teams(data_dir, "author_name")),
    )


def test_components_of_long_chains_across_small_arrow_batches(spark):
    names = [f"n{n:04d}" for n in range(3000)]
    edges = [
        *pairwise(names[:1500]),
        *pairwise(names[1500:2000]),
        *((names[2000], name) for name in names[2000:2990]),
    ]
    edges += [(name, name) for name in [*names[2990:], "", "nan", "a\0b", "a\0c"]]
    random.Random(1).shuffle(edges)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = connected_components(
            create_literal_dataframe(spark, edges, "a STRING, b STRING")
        )
    assert_same_rows(components_df, find_connected_components(edges))


def test_dois_link_ids_transitively_ignoring_only_ascii_case(spark):
    id_doi_pairs = [("c", "10/X"), ("b", " 10/x "), ("b", "10/y"), ("a", "10/Y")]
    id_doi_pairs += [("d", "10/É"), ("e", "10/é"), ("f", ""), ("g", " ")]
    groups_df = networks.work_identity_groups(
        create_raw_df(
            spark,
            "works_raw",
            [make_feed_record(work_id, doi=doi) for work_id, doi in id_doi_pairs],
        )
    )
    assert_same_rows(
        groups_df,
        [
            *((work_id, "a", 3) for work_id in "abc"),
            *((work_id, work_id, 1) for work_id in "defg"),
        ],
    )


@on_all_tables
def test_institution_influence(spark, data_dir):
    teams = load_teams(data_dir, "institution_name")
    rows = works.institution_influence(spark, data_dir).collect()
    assert {row[0]: row.partners for row in rows} == {
        name: len(neighbours) for name, neighbours in build_adjacency(teams).items()
    }
    assert {row[0]: row.influence for row in rows} == pytest.approx(
        compute_pagerank(teams), rel=0.001
    )
    assert sum(row.influence for row in rows) == pytest.approx(1 if rows else 0)


@pytest.mark.parametrize(
    "teams",
    [
        ["a", "b"],
        ["ab"],
        ["ab", "ac", "ad", "ad", "e", "fg"],
        list(pairwise("abcdefghijklmnop")),
    ],
)
def test_influence_in_degenerate_networks(spark, teams):
    records = [
        make_feed_record(f"W{n}", authorships=[make_authorship("Ana", *team)])
        for n, team in enumerate(teams)
    ]
    raw_df = create_raw_df(spark, "works_raw", records)
    scores = dict(networks.institution_influence(raw_df).drop("partners").collect())
    assert scores == pytest.approx(compute_pagerank(teams), rel=0.001)


@on_all_tables
def test_collaboration_distance(spark, data_dir):
    adjacency = build_adjacency(load_teams(data_dir, "author_name"))
    hops = (
        compute_hop_distances(
            min(adjacency, key=lambda name: (-len(adjacency[name]), name)), adjacency
        )
        if adjacency
        else {}
    )
    expected = [
        (name, len(neighbours), hops.get(name))
        for name, neighbours in adjacency.items()
    ]
    assert_same_rows(works.collaboration_distance(spark, data_dir), expected)


def test_distance_on_chain_exceeding_levels_per_plan(spark, monkeypatch):
    monkeypatch.setattr(distances, "LEVELS_PER_PLAN", 3)
    teams = [*pairwise("abcdefghij"), "yz"]
    raw_df = create_raw_df(
        spark,
        "works_raw",
        [make_feed_record(f"W{n}", team) for n, team in enumerate(teams)],
    )
    actual = dict(networks.collaboration_distance(raw_df).drop("coauthors").collect())
    assert actual == {
        **compute_hop_distances("b", build_adjacency(teams)),
        "y": None,
        "z": None,
    }


def test_tiled_pair_generation_emits_each_pair_once(spark):
    members = [f"m{n:02d}" for n in range(11)]
    teams_df = create_literal_dataframe(
        spark, [(members,), (["alone"],), ([],)], "members ARRAY<STRING>"
    )
    assert_same_rows(
        generate_member_pairs(teams_df, "members", "a", "b", tile=3),
        combinations(members, 2),
    )


@on_all_tables
def test_communities_partition_all_authors_within_connected_components(spark, data_dir):
    component_by_author = {
        name: component
        for name, component, _ in find_connected_components(
            load_teams(data_dir, "author_name")
        )
    }
    rows = works.research_communities(spark, data_dir).collect()
    assert sorted(row.author_name for row in rows) == sorted(component_by_author)
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.author_name)
    for name, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component_by_author[name] == component_by_author[community]


def test_communities_have_high_modularity_and_are_independent_of_row_order(
    spark, sample_dir
):
    rows = works.research_communities(spark, sample_dir).collect()
    assert (
        modularity(
            load_teams(sample_dir, "author_name"),
            {row[0]: row.community for row in rows},
        )
        >= 0.8
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = read_raw_table(spark, sample_dir, "works_raw").repartition(5)
        assert_same_rows(networks.research_communities(repartitioned_df), rows)


def test_community_detection_converges_on_long_chain_and_cleans_up_checkpoints(spark):
    teams = list(pairwise(f"{number * 7919 % 2003:04d}" for number in range(2000)))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "tarnhouse")
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    rows = networks.research_communities(
        create_raw_df(
            spark, "works_raw", [make_feed_record(team[0], team) for team in teams]
        )
    ).collect()
    assert modularity(teams, {row.author_name: row.community for row in rows}) >= 0.94
    assert len(set(checkpoint_dir.glob("*")) - existing_checkpoints) <= 3


def test_community_detection_avoids_reshuffling_names_and_converged_teams(spark):
    rng = random.Random(1)
    cliques = [[rng.randbytes(20).hex() for _ in range(5)] for _ in range(1000)]
    teams = [(list(team),) for clique in cliques for team in combinations(clique, 4)]
    network = Network.of(
        create_literal_dataframe(spark, teams, "members ARRAY<STRING>"), "members"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), disk_traffic(spark) as io_metrics:
        actual = detect_communities(network).collect()
    assert_same_rows(
        actual, [(name, min(clique), 5) for clique in cliques for name in clique]
    )
    assert io_metrics["bytes"] <= 500 * network.seats.count()
