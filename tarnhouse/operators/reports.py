"""Standard warehouse reports built on the cleaned tables.

Totals sum all measures without weighting, and are null for groups with no non-null value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    lit,
    try_divide,
    when,
    year,
)

from tarnhouse.operators.relational import (
    ascending_order,
    filter_not_null,
    sort_descending,
    top_k,
)

SUMMARY_KEY = ("state", "border", "measure")


def total_crossings() -> Column:
    return F.sum("value").alias("total_crossings")


def yearly_crossings(crossings: DataFrame) -> DataFrame:
    """Return total crossings per year, oldest first."""
    return (
        crossings.groupBy(year("date").alias("year"))
        .agg(total_crossings())
        .orderBy("year")
    )


def busiest_ports(crossings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ports by total crossings. Ports are identified by name and state."""
    return top_k(
        crossings.groupBy("port_name", "state").agg(F.sum("value").alias("total")),
        "total",
        k,
    )


def top_cited_works(works: DataFrame, k: int = 20, is_stored: bool = True) -> DataFrame:
    """Return the ``k`` most-cited distinct rows. A work fetched with two different citation counts is two rows.

    A narrow scan first finds the ``k``-th highest distinct count. Filtering on that threshold before
    deduplicating avoids shuffling every title and author list. If ``is_stored`` is true, the threshold is
    collected eagerly so that predicate pushdown can skip data using Parquet statistics. Input that is
    cleaned on the fly cannot benefit from data skipping, so its threshold stays a scalar subquery.
    """
    citation_counts = (
        filter_not_null(works, "cited_by_count").select("cited_by_count").distinct()
    )
    kth_count = top_k(citation_counts, "cited_by_count", k).agg(
        when(count("*") == k, F.min("cited_by_count"))
    )
    threshold = lit(kth_count.first()[0]) if is_stored else kth_count.scalar()
    candidates = works.filter(threshold.isNull() | (col("cited_by_count") >= threshold))
    projected = candidates.select(
        "title", "cited_by_count", "author_names", "institution_names"
    )
    return top_k(projected.distinct(), "cited_by_count", k)


def yearly_by_border(crossings: DataFrame) -> DataFrame:
    """Return total crossings, the number of distinct port names and the mean value per year and border."""
    aggregated = crossings.groupBy(year("date").alias("year"), "border").agg(
        total_crossings(),
        count_distinct("port_name").alias("num_ports"),
        F.round(try_divide(F.sum("value"), count("value"))).alias("avg_per_record"),
    )
    return aggregated.orderBy(*ascending_order("year", "border"))


def summary_totals(crossings: DataFrame) -> DataFrame:
    """Return totals by state, border and measure. The result is small enough to load into a chart."""
    return crossings.groupBy(*SUMMARY_KEY).agg(total_crossings())


def crossings_summary(crossings: DataFrame) -> DataFrame:
    """Return the summary totals in descending order."""
    return sort_descending(summary_totals(crossings), "total_crossings")


def crossings_summary_slices(crossings: DataFrame) -> DataFrame:
    """Return every subtotal of the summary. The ``by_`` flags distinguish null values from rolled-up columns.

    The cube expands its input eightfold, so records are pre-aggregated by port first.
    """
    per_port = crossings.groupBy(*SUMMARY_KEY, "port_name").agg(
        count("*").alias("row_count"), total_crossings()
    )
    grouping_flags = {f"by_{column}": grouping(column) == 0 for column in SUMMARY_KEY}
    subtotals = per_port.cube(*SUMMARY_KEY).agg(
        *(flag.alias(name) for name, flag in grouping_flags.items()),
        F.sum("row_count").alias("row_count"),
        F.sum("total_crossings").alias("total_crossings"),
        count_distinct("port_name").alias("num_ports"),
    )
    return subtotals.select(
        *grouping_flags, *SUMMARY_KEY, "row_count", "total_crossings", "num_ports"
    )
