"""Publication and citation metrics for authors, institutions and subjects, over deduplicated works."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_size,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tarnhouse.functions import work_fields
from tarnhouse.operators.relational import (
    descending_order,
    filter_not_null,
    top_k_per_group,
)
from tarnhouse.operators.work_versions import current_works
from tarnhouse.runtime.scratch import materialize


def authorship_rows(raw: DataFrame) -> DataFrame:
    """Return one row per work, authorship and institution.

    An authorship with no institutions gets ``institution_position`` 0.
    """
    authorships = current_works(raw, "authorships").select(
        "work_id", posexplode("authorships").alias("author_index", "authorship")
    )
    affiliations = authorships.select(
        "*", posexplode_outer("authorship.institutions").alias("index", "institution")
    )
    return affiliations.select(
        "work_id",
        (col("author_index") + 1).alias("author_position"),
        zeroifnull(col("index") + 1).alias("institution_position"),
        col("authorship.author.display_name").alias("author_name"),
        col("institution.display_name").alias("institution_name"),
        "institution.country_code",
    )


def open_access_by_month(raw: DataFrame) -> DataFrame:
    """Compute work count, monthly share, and mean and median citations per publication month and access status.

    The exact median is computed from a histogram of citation counts to avoid collecting each group's works.
    """
    group_keys = ("month", "open_access_status")
    works = current_works(
        raw,
        _publication_month(),
        "cited_by_count",
        work_fields.open_access_status(),
        work_fields.is_open_access(),
    )
    histogram = works.groupBy(*group_keys, "cited_by_count").agg(
        count("*").alias("works"),
        count("cited_by_count").alias("counted"),
        count_if("is_open_access").alias("open_works"),
    )
    group_window = Window.partitionBy(*group_keys)
    citations = col("cited_by_count")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("counted").over(group_window.orderBy(citations)),
            "all": F.sum("counted").over(group_window),
        }
    )
    lower_median = F.min(when(2 * col("so_far") >= col("all"), citations))
    upper_median = F.min(when(2 * col("so_far") > col("all"), citations))
    group_stats = cumulative.groupBy(*group_keys).agg(
        F.sum("works").alias("works"),
        F.sum("open_works").alias("open_works"),
        try_divide(F.sum(citations * col("counted")), F.sum("counted")).alias(
            "mean_citations"
        ),
        (lower_median / 2 + upper_median / 2).alias("median_citations"),
    )
    share = (col("works") / F.sum("works").over(Window.partitionBy("month"))).alias(
        "month_share"
    )
    return group_stats.select(
        *group_keys, "works", share, "open_works", "mean_citations", "median_citations"
    )


def top_cited_per_concept(raw: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most-cited works for each concept."""
    works = filter_not_null(
        current_works(raw, "title", "cited_by_count", work_fields.concepts()),
        "cited_by_count",
    )
    work_concepts = works.select(
        explode("concepts").alias("concept"), "work_id", "title", "cited_by_count"
    )
    ranked = top_k_per_group(
        work_concepts, ["concept"], descending_order("cited_by_count", "work_id"), k
    )
    return ranked.select("concept", "place", "work_id", "title", "cited_by_count")


def author_impact(raw: DataFrame) -> DataFrame:
    """Compute each author's work count, first-author count, total citations and h-index.

    The h-index is computed from a histogram as the maximum of min(n, c), where n works have at least c citations.
    Each author's window partition therefore has one row per distinct citation count rather than per work.
    """
    first_author = get(work_fields.authorship_names(), 0).alias("first_author")
    works = current_works(raw, work_fields.authors(), first_author, _citations())
    work_authors = works.withColumn("author_name", explode("authors"))
    histogram = work_authors.groupBy("author_name", "citations").agg(
        count("*").alias("works"),
        count_if(col("author_name") == col("first_author")).alias("led"),
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("author_name").orderBy(desc("citations"))
    )
    return (
        histogram.withColumn(
            "h", greatest(least(cumulative_works, "citations"), lit(0))
        )
        .groupBy("author_name")
        .agg(
            F.sum("works").alias("works"),
            F.sum("led").alias("first_author_works"),
            F.sum(col("citations") * col("works")).alias("citations"),
            F.max("h").cast("int").alias("h_index"),
        )
    )


def institution_ranking(raw: DataFrame) -> DataFrame:
    """Rank institutions by work count, with citations and a fractional count that splits joint works equally."""
    works = current_works(
        raw, work_fields.institutions(), work_fields.is_open_access(), _citations()
    )
    work_institutions = works.withColumn(
        "partners", array_size("institutions")
    ).withColumn("institution_name", explode("institutions"))
    totals = work_institutions.groupBy("institution_name").agg(
        count("*").alias("works"),
        F.sum(1 / col("partners")).alias("fractional_works"),
        F.sum("citations").alias("citations"),
        count_if("is_open_access").alias("open_works"),
    )
    totals = materialize(totals, "institution-totals")
    # This single-partition window ranks only the distinct work counts. For c work-institution pairs there
    # are fewer than sqrt(2c) of them: under 1.5 million for a trillion pairs.
    higher_ranked_count = F.sum("count").over(Window.orderBy(desc("works"))) - col(
        "count"
    )
    ranks = (
        totals.groupBy("works")
        .count()
        .select("works", (higher_ranked_count + 1).alias("place"))
    )
    return totals.join(ranks, "works").select(*totals.columns, "place")


def concept_trends(raw: DataFrame) -> DataFrame:
    """Compute each concept's share of works per month, along with its share in the previous month."""
    works = current_works(raw, _publication_month(), work_fields.concepts())
    # Append a null concept to every work to compute the monthly totals in the same pass.
    work_concepts = works.select(
        "month", explode(array_append("concepts", None)).alias("concept")
    )
    counts = materialize(
        work_concepts.groupBy("concept", "month").agg(count("*").alias("works")),
        "concept-months",
    )

    monthly_totals = counts.filter(col("concept").isNull()).select(
        "month", col("works").alias("all")
    )
    next_month = add_months("month", 1).alias("month")
    return (
        filter_not_null(counts, "concept")
        .join(
            counts.select("concept", next_month, col("works").alias("before")),
            ["concept", "month"],
            "left",
        )
        .join(monthly_totals, "month")
        .join(
            monthly_totals.select(next_month, col("all").alias("all_before")),
            "month",
            "left",
        )
        .select(
            "concept",
            "month",
            "works",
            (col("works") / col("all")).alias("share"),
            (zeroifnull("before") / col("all_before")).alias("previous_share"),
        )
    )


def _publication_month() -> Column:
    return trunc("publication_date", "month").alias("month")


def _citations() -> Column:
    return zeroifnull("cited_by_count").alias("citations")
