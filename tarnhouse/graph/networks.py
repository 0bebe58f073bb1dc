"""Graph analyses of the works feed: ids linked by DOIs, co-authorship and institution collaboration."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    translate,
    trim,
)

from tarnhouse.functions import work_fields
from tarnhouse.graph.communities import detect_communities
from tarnhouse.graph.components import connected_components
from tarnhouse.graph.distances import distances_from
from tarnhouse.graph.pagerank import pagerank
from tarnhouse.graph.teams import Network, count_partners
from tarnhouse.operators.relational import filter_not_null, top_k
from tarnhouse.operators.skew import join_skewed
from tarnhouse.operators.work_versions import current_works
from tarnhouse.runtime.scratch import materialize


def work_identity_groups(raw: DataFrame) -> DataFrame:
    """Group work ids that refer to the same paper, linked directly or transitively by a DOI in any fetch.

    Most ids share no DOI. They form singleton groups and skip the connected components step.
    """
    # DOIs are case-insensitive for ASCII only; lower() would also fold non-ASCII letters.
    doi = translate(trim("doi"), string.ascii_uppercase, string.ascii_lowercase)
    work_dois = materialize(
        filter_not_null(raw, "id").select("id", doi.alias("doi")).distinct(), "dois"
    )
    with_doi = work_dois.filter(col("doi") != "")
    shared_dois = (
        with_doi.groupBy("doi")
        .agg(F.min("id").alias("least"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    # Link each id to the minimum id for its DOI, which connects the group without generating all pairs.
    groups = connected_components(
        join_skewed(with_doi, shared_dois, ["doi"]).select("id", "least")
    )

    ids = work_dois.select(col("id").alias("node")).distinct()
    return ids.join(groups, "node", "left").select(
        col("node").alias("work_id"),
        coalesce("group", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def coauthor_components(raw: DataFrame) -> DataFrame:
    """Compute the connected components of the co-authorship graph of current works."""
    works = current_works(raw, work_fields.authors()).select(
        "authors", array_min("authors").alias("least")
    )
    edges = works.select(explode("authors"), "least").distinct()
    return connected_components(edges).toDF("author_name", "network", "network_size")


def institution_influence(raw: DataFrame) -> DataFrame:
    """Return each institution's partner count and PageRank, with edges weighted by shared works."""
    network = Network.of(current_works(raw, work_fields.institutions()), "institutions")
    scored = count_partners(network).join(pagerank(network), "member")
    return scored.toDF("institution_name", "partners", "influence")


def collaboration_distance(raw: DataFrame) -> DataFrame:
    """Return each author's co-author count and hop distance from the author with the most co-authors."""
    network = _build_author_network(raw)
    authors = materialize(count_partners(network), "coauthor-counts")
    distances = distances_from(network, top_k(authors, "partners", 1))
    return authors.join(distances, "member", "left").toDF(
        "author_name", "coauthors", "distance"
    )


def research_communities(raw: DataFrame) -> DataFrame:
    """Detect communities of densely connected authors in the co-authorship graph of current works."""
    return detect_communities(_build_author_network(raw)).toDF(
        "author_name", "community", "community_size"
    )


def _build_author_network(raw: DataFrame) -> Network:
    return Network.of(current_works(raw, work_fields.authors()), "authors")
