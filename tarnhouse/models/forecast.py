"""Seasonal forecasting of monthly traffic for every port and measure.

The model multiplies a level by a month-of-year seasonal factor. Both are medians, because the counts
contain spikes, duplicate reports and sign errors. All series are fitted at once, in a single aggregation
over their yearly rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_repeat,
    array_size,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tarnhouse.functions.arrays import array_count, array_mean, array_median
from tarnhouse.functions.binding import let
from tarnhouse.operators.relational import with_column_once
from tarnhouse.operators.series import MONTHS, SERIES_KEY, monthly_totals_by_year

MIN_TRAINING_MONTHS = 24

# A month's ratio to the yearly mean is only meaningful if most months in that year have data.
MIN_MONTHS_PER_YEAR = 9

# Shrink factors with little history toward 1 by adding this many years of pseudo-observations equal to 1.
PRIOR_YEARS = 0.5

# Number of most recent monthly totals used to estimate the level: enough to average out noise, few enough
# to follow a trend.
LEVEL_MONTHS = 18


def forecast_port_traffic(crossings: DataFrame, first_month: date) -> DataFrame:
    """Forecast twelve months starting at ``first_month``, training only on earlier months.

    Returns one row per month for each series with enough history, including the ``actual`` total if available.
    """
    models = _fit_seasonal_model(
        monthly_totals_by_year(crossings, first_month.month), first_month.year
    )
    forecast_months = models.select("*", posexplode("factors").alias("index", "factor"))
    return forecast_months.select(
        *SERIES_KEY,
        add_months(lit(first_month.replace(day=1)), col("index")).alias("month"),
        get("actuals", "index").alias("actual"),
        (col("level") * col("factor")).alias("forecast"),
    )


def _fit_seasonal_model(totals_by_year: DataFrame, forecast_year: int) -> DataFrame:
    """Return each series' ``level``, twelve seasonal ``factors``, and ``actuals`` for the forecast year."""
    # The collected list is bounded: one entry per calendar year, regardless of the number of source records.
    series = totals_by_year.groupBy(*SERIES_KEY).agg(
        collect_list(when(col("year") < forecast_year, struct("year", "totals"))).alias(
            "training"
        ),
        F.max(when(col("year") == forecast_year, col("totals"))).alias("actuals"),
    )
    history = transform(sort_array("training")["totals"], _clip_negative_totals)
    eligible_series = series.filter(
        array_count(flatten("training.totals")) >= MIN_TRAINING_MONTHS
    )
    with_factors = with_column_once(
        eligible_series.withColumn("history", history),
        "factors",
        _seasonal_factors(col("history")),
    )

    deseasonalized = transform(
        "history", lambda totals: zip_with(totals, "factors", try_divide)
    )
    recent_totals = F.slice(
        array_compact(flatten(deseasonalized)), -LEVEL_MONTHS, LEVEL_MONTHS
    )
    return with_factors.select(
        *SERIES_KEY, array_median(recent_totals).alias("level"), "factors", "actuals"
    )


def _clip_negative_totals(totals: Column) -> Column:
    return transform(totals, lambda total: when(total < 0, 0).otherwise(total))


def _seasonal_factors(history: Column) -> Column:
    """Compute each month's seasonal factor: its median ratio to the year's monthly mean, shrunk toward 1."""

    def normalize_by_mean(totals: Column) -> Column:
        mean = when(array_count(totals) >= MIN_MONTHS_PER_YEAR, array_mean(totals))
        return zip_with(totals, array_repeat(mean, len(MONTHS)), try_divide)

    def estimate_factor(ratios: Column) -> Column:
        n_years = array_size(ratios)
        return (n_years * zeroifnull(array_median(ratios)) + PRIOR_YEARS) / (
            n_years + PRIOR_YEARS
        )

    def group_by_month(ratios: Column) -> Column:
        return transform(
            lit(list(MONTHS)),
            lambda index: array_compact(transform(ratios, lambda r: r[index])),
        )

    return transform(
        let(transform(history, normalize_by_mean), group_by_month), estimate_factor
    )
