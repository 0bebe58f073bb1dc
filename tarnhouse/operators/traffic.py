"""Traffic trends and rankings for borders and ports. All windows run over aggregates, never individual records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    month,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tarnhouse.functions.places import is_plausible_position
from tarnhouse.operators.relational import (
    join_null_safe,
    descending_order,
    filter_not_null,
    top_k_per_group,
)
from tarnhouse.operators.reports import total_crossings
from tarnhouse.operators.series import PORT_KEY, SERIES_KEY
from tarnhouse.operators.skew import join_skewed
from tarnhouse.runtime.scratch import materialize

_RANKING_KEY = ("year", "measure")


def border_yearly_trend(crossings: DataFrame) -> DataFrame:
    """Return each border's yearly total, year-over-year growth, share of the year's total, and peak-year flag."""
    yearly = crossings.groupBy("border", year("date").alias("year")).agg(
        total_crossings()
    )
    total = col("total_crossings")
    border_window = Window.partitionBy("border")
    prev_year_total = F.max(total).over(
        border_window.orderBy("year").rangeBetween(-1, -1)
    )
    return filter_not_null(yearly, "total_crossings").withColumns(
        {
            "growth": try_divide(total - prev_year_total, prev_year_total),
            "year_share": try_divide(
                total, F.sum(total).over(Window.partitionBy("year"))
            ),
            "is_peak": total == F.max(total).over(border_window),
        }
    )


def seasonal_index(crossings: DataFrame) -> DataFrame:
    """Compute each calendar month's mean total relative to the overall monthly mean, per border and measure."""
    monthly = crossings.groupBy(
        "border", "measure", trunc("date", "month").alias("month")
    ).agg(total_crossings())
    calendar_months = (
        filter_not_null(monthly, "total_crossings")
        .groupBy("border", "measure", month("month").alias("month_of_year"))
        .agg(count("*").alias("years"), F.sum("total_crossings").alias("total"))
    )
    group_window = Window.partitionBy("border", "measure")
    mean_total = col("total") / col("years")
    overall_mean = F.sum("total").over(group_window) / F.sum("years").over(group_window)
    metrics = {
        "mean_total": mean_total,
        "seasonal_index": try_divide(mean_total, overall_mean),
    }
    return calendar_months.withColumns(metrics).drop("total")


def top_ports_per_year(crossings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest ports per year and measure, with their rank in the previous year."""
    by_year = crossings.groupBy(year("date").alias("year"), "measure", *PORT_KEY)
    totals = materialize(
        filter_not_null(by_year.agg(F.sum("value").alias("total")), "total"),
        "port-years",
    )
    top_ports = top_k_per_group(
        totals, _RANKING_KEY, descending_order("total", *PORT_KEY), k
    )
    ranking = join_null_safe(
        top_ports,
        _previous_year_ranks(top_ports, totals),
        (*_RANKING_KEY, "place"),
        "left",
    )
    return ranking.select(*_RANKING_KEY, "place", *PORT_KEY, "total", "previous_place")


def port_directory(crossings: DataFrame) -> DataFrame:
    """Return one row per port with its date range, measure count, total crossings and latest plausible position."""
    # Selecting a position needs a sort aggregate, so the records are first reduced with a hash aggregate.
    per_location = crossings.groupBy(*SERIES_KEY, "latitude", "longitude").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        total_crossings(),
    )
    has_valid_position = is_plausible_position(col("latitude"), col("longitude"))
    latest_position = F.max(
        when(has_valid_position, struct("last_date", "latitude", "longitude"))
    )
    return per_location.groupBy(*PORT_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("measure").alias("measure_count"),
        F.sum("total_crossings").alias("total_crossings"),
        latest_position["latitude"].alias("latitude"),
        latest_position["longitude"].alias("longitude"),
    )


def _previous_year_ranks(top_ports: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute ``previous_place`` for each top port that has a total in the previous year.

    Ranking all ports would sort each year's ports in a single task. Instead, a top port's previous rank
    is computed by counting the ports ranked ahead of it, plus itself.
    """
    tie_breaker = struct("port_name", col("state").isNull(), "state").alias(
        "tie_breaker"
    )
    prev_year = totals.select(
        (col("year") + 1).alias("year"), "measure", *PORT_KEY, "total", tie_breaker
    )
    top_ports_prev_year = join_null_safe(
        top_ports.drop("total"), prev_year, (*_RANKING_KEY, *PORT_KEY)
    ).drop(*PORT_KEY)
    peers = prev_year.drop(*PORT_KEY).withColumnsRenamed(
        {"total": "rival_total", "tie_breaker": "rival_tie_breaker"}
    )

    is_tied = col("rival_total") == col("total")
    ranks_at_or_above = (col("rival_total") > col("total")) | (
        is_tied & (col("rival_tie_breaker") <= col("tie_breaker"))
    )
    peers_at_or_above = join_skewed(peers, top_ports_prev_year, _RANKING_KEY).filter(
        ranks_at_or_above
    )
    return peers_at_or_above.groupBy(*_RANKING_KEY, "place").agg(
        count("*").cast("int").alias("previous_place")
    )
