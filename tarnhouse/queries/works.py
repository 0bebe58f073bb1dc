"""Reports, graph analytics and predictions over the feed of scholarly works."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.graph import networks, ties
from tarnhouse.models import author_identity, predictions, subjects
from tarnhouse.operators import (
    bibliometrics,
    cleaning,
    reports,
    sketches,
    work_versions,
)
from tarnhouse.plans.lake import Lake
from tarnhouse.sources.raw_tables import read_raw_table

TRAINING_CUTOFF = date(2026, 2, 1)


def _read_raw_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "works_raw")


def top_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-cited works, deduplicating identical refetches."""
    return reports.top_cited_works(
        cleaning.clean_works(_read_raw_works(spark, data_dir)), is_stored=False
    )


def primary_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its first author and that author's first institution and country."""
    return cleaning.primary_affiliation(_read_raw_works(spark, data_dir))


def recent_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works published in the 30 days up to the feed's latest ingest timestamp."""
    return work_versions.recent_works(_read_raw_works(spark, data_dir))


def work_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each work's title, citation count and access status, with validity intervals."""
    return work_versions.work_change_history(_read_raw_works(spark, data_dir))


def citation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work's citation gain and growth rate between its first and last fetch."""
    return work_versions.citation_growth(_read_raw_works(spark, data_dir))


def authorship_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work, author and institution, so names can be queried without splitting strings."""
    return bibliometrics.authorship_rows(_read_raw_works(spark, data_dir))


def open_access_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of works and the citations for each access status, by publication month."""
    return bibliometrics.open_access_by_month(_read_raw_works(spark, data_dir))


def top_cited_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-cited works per concept."""
    return bibliometrics.top_cited_per_concept(_read_raw_works(spark, data_dir))


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's work count, citation count and h-index."""
    return bibliometrics.author_impact(_read_raw_works(spark, data_dir))


def institution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions by work count, and include citations and fractional counts."""
    return bibliometrics.institution_ranking(_read_raw_works(spark, data_dir))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-publication volume for each pair of countries."""
    return ties.country_collaboration(_read_raw_works(spark, data_dir))


def concept_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each concept's monthly share of works with its share in the previous month."""
    return bibliometrics.concept_trends(_read_raw_works(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge list of the co-authorship graph, with each edge's weight and date range."""
    return ties.coauthor_pairs(_read_raw_works(spark, data_dir))


def work_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group work IDs that refer to the same paper, based on shared DOIs."""
    return networks.work_identity_groups(_read_raw_works(spark, data_dir))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the co-authorship graph."""
    return networks.coauthor_components(_read_raw_works(spark, data_dir))


def institution_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each institution in the collaboration graph."""
    return networks.institution_influence(_read_raw_works(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's distance from the best-connected author, in co-authorship hops."""
    return networks.collaboration_distance(_read_raw_works(spark, data_dir))


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who mostly publish with one another."""
    return networks.research_communities(_read_raw_works(spark, data_dir))


def approx_distinct_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct works and authors per day, per month and overall."""
    sketch_table = Lake.over(spark, data_dir, lake_root).staged("daily_sketches")
    sketch_table.replace(sketches.daily_sketches(_read_raw_works(spark, data_dir)))
    return sketches.estimate_distinct_by_period(sketch_table.read())


def approx_frequent_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institutions that account for roughly 0.5% or more of all mentions in the raw feed."""
    return sketches.frequent_institutions(_read_raw_works(spark, data_dir))


def predict_open_access(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of open access for new works and works missing the flag."""
    return predictions.predict_open_access(_read_raw_works(spark, data_dir), cutoff)


def predict_citations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each new work's citation count as a baseline for its actual count."""
    return predictions.predict_citations(_read_raw_works(spark, data_dir), cutoff)


def tag_work_concepts(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the primary concept from the title for new works and works without concepts."""
    return subjects.tag_work_concepts(_read_raw_works(spark, data_dir), cutoff)


def resolve_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each author name variant to a canonical author so that author totals are not split."""
    return author_identity.resolve_author_names(_read_raw_works(spark, data_dir))
