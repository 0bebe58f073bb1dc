"""Edge lists of the collaboration networks, the only outputs that require explicit pairs.

Pairs are generated within each work's byline, never by joining on an author, institution or country.
This avoids join skew: a member on a third of all works adds no cost beyond processing those works.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    lit,
    sequence,
    sort_array,
)

from tarnhouse.functions import work_fields
from tarnhouse.operators.work_versions import current_works
from tarnhouse.runtime.scratch import materialize

# Maximum number of members on each side of a tile during pair generation.
TILE_SIZE = 128


def country_collaboration(raw: DataFrame) -> DataFrame:
    """Return the shared work count and Jaccard similarity for each pair of collaborating countries."""
    works = current_works(raw, sort_array(work_fields.countries()).alias("countries"))
    # Pre-aggregate by country set so that pairs are generated once per distinct set.
    country_sets = materialize(works.groupBy("countries").count(), "country-sets")
    pairs = generate_member_pairs(country_sets, "countries", "country_a", "country_b")
    pair_counts = pairs.groupBy("country_a", "country_b").agg(
        F.sum("count").alias("shared_works")
    )
    totals = (
        country_sets.select(explode("countries"), "count").groupBy("col").sum("count")
    )
    union_size = col("works_a") + col("works_b") - col("shared_works")
    return (
        pair_counts.join(totals.toDF("country_a", "works_a"), "country_a")
        .join(totals.toDF("country_b", "works_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "shared_works",
            (col("shared_works") / union_size).alias("overlap"),
        )
    )


def coauthor_pairs(raw: DataFrame) -> DataFrame:
    """Return all co-author pairs. Each shared work with n authors adds 1/(n-1) to the pair's ``strength``."""
    works = current_works(
        raw, "publication_date", sort_array(work_fields.authors()).alias("authors")
    )
    # Pre-aggregate by team so that a team with many works is expanded into pairs only once.
    teams = (
        works.filter(array_size("authors") > 1)
        .groupBy("authors")
        .agg(
            count("*").alias("shared_works"),
            (count("*") / (array_size("authors") - 1)).alias("strength"),
            F.min("publication_date").alias("first_date"),
            F.max("publication_date").alias("last_date"),
        )
    )
    return (
        generate_member_pairs(teams, "authors", "author_a", "author_b")
        .groupBy("author_a", "author_b")
        .agg(
            F.sum("shared_works").alias("shared_works"),
            F.sum("strength").alias("strength"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def generate_member_pairs(
    teams: DataFrame,
    members_col: str,
    left_col: str,
    right_col: str,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Explode each team's sorted ``members_col`` array into one row per pair, keeping the other columns.

    The upper triangle of each team's pair matrix is split into square tiles, which are repartitioned
    before being exploded so that a very large team is spread across tasks.
    """
    other_cols = [column for column in teams.columns if column != members_col]
    team_size = array_size(members_col)
    tiles = (
        teams.filter(team_size > 1)
        .withColumn("row", explode(sequence(lit(1), team_size, lit(tile))))
        .withColumn("column", explode(sequence("row", team_size, lit(tile))))
        .select(
            *other_cols,
            F.slice(members_col, "row", tile).alias(left_col),
            F.slice(members_col, "column", tile).alias(right_col)
        )
        .repartition(left_col, right_col)
    )
    pairs = tiles.withColumn(left_col, explode(left_col)).withColumn(
        right_col, explode(right_col)
    )
    return pairs.filter(col(left_col) < col(right_col))
