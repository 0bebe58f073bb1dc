"""Monthly traffic time series per port and measure: trailing totals, gaps and outliers.

A series is represented as one row per year with an array of twelve monthly totals. Values are aggregated
into those arrays before the first shuffle, so only a twelfth of the rows are shuffled and sorted. This also
limits skew: a port with a third of all records still contributes only one row per year to any window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    first,
    floor,
    get,
    inline,
    lit,
    make_date,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from tarnhouse.functions.dates import month_index, month_start
from tarnhouse.operators.relational import filter_not_null

PORT_KEY = ("port_name", "state")
SERIES_KEY = (*PORT_KEY, "measure")

MONTHS = range(12)


def monthly_totals_by_year(crossings: DataFrame, start_month: int = 1) -> DataFrame:
    """Return one row per series and ``year`` with twelve monthly ``totals``, null for months with no valid value.

    With a ``start_month`` of 4, a year runs from April to March and is labelled with the year in which it starts.
    """
    fiscal_month = col("month_no") - (start_month - 1)
    monthly_values = crossings.withColumn("month_no", month_index(col("date"))).select(
        *SERIES_KEY,
        floor(fiscal_month / 12).cast("int").alias("year"),
        (fiscal_month % 12).alias("index"),
        "value",
    )
    totals = array(
        *(F.sum(when(col("index") == index, col("value"))) for index in MONTHS)
    )
    return monthly_values.groupBy(*SERIES_KEY, "year").agg(totals.alias("totals"))


def port_trailing_year_totals(crossings: DataFrame) -> DataFrame:
    """Return each series' monthly total, trailing twelve-calendar-month total, and same-month prior-year total."""
    prev_year = first("totals").over(
        Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    null_totals = array_repeat(lit(None).cast("bigint"), 12)
    yearly = monthly_totals_by_year(crossings).withColumn(
        "two_years", concat(coalesce(prev_year, null_totals), "totals")
    )

    year_ago_total, *trailing_totals = (
        get("two_years", col("index") + offset) for offset in range(13)
    )
    return _explode_months(yearly).select(
        *SERIES_KEY,
        "month",
        "total",
        sum(zeroifnull(total) for total in trailing_totals).alias("rolling_total"),
        sum(total.isNotNull().cast("int") for total in trailing_totals).alias(
            "months_present"
        ),
        year_ago_total.alias("year_ago_total"),
    )


def port_reporting_gaps(crossings: DataFrame) -> DataFrame:
    """Find the ranges of consecutive missing months between two reported months of each series."""
    month_indexes = transform(
        "totals", lambda total, index: when(total.isNotNull(), col("year") * 12 + index)
    )
    prev_reported_month = F.max(array_max("reported")).over(
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_pairs = (
        monthly_totals_by_year(crossings)
        .select(*SERIES_KEY, "year", array_compact(month_indexes).alias("reported"))
        .withColumn("before", array_prepend("reported", prev_reported_month))
        .select(*SERIES_KEY, inline(arrays_zip("before", "reported")))
    )
    missing_months = col("reported") - col("before") - 1
    return month_pairs.filter(missing_months > 0).select(
        *SERIES_KEY,
        month_start(col("before") + 1).alias("first_month"),
        month_start(col("reported") - 1).alias("last_month"),
        missing_months.alias("missing_months"),
    )


def port_outlier_months(
    crossings: DataFrame, factor: int = 3, min_samples: int = 5
) -> DataFrame:
    """Find monthly totals more than ``factor`` times above or below the series' median for that calendar month.

    A calendar month is only checked if it has at least ``min_samples`` totals and a positive median (``typical``).
    """
    series_window = Window.partitionBy(*SERIES_KEY)

    def seasonal_median(total: Column) -> Column:
        return when(
            count(total).over(series_window) >= min_samples,
            F.median(total).over(series_window),
        )

    medians = array(*(seasonal_median(col("totals")[index]) for index in MONTHS))
    monthly = _explode_months(
        monthly_totals_by_year(crossings).withColumn("medians", medians)
    )
    total = col("total")
    median = get("medians", "index")
    direction = when(total > factor * median, "high").when(
        factor * total < median, "low"
    )
    return monthly.filter((median > 0) & direction.isNotNull()).select(
        *SERIES_KEY,
        "month",
        "total",
        median.alias("typical"),
        direction.alias("direction"),
    )


def _explode_months(yearly: DataFrame) -> DataFrame:
    """Explode calendar years into one row per ``month`` with a non-null ``total``, with its ``index`` in the year."""
    monthly = filter_not_null(
        yearly.select("*", posexplode("totals").alias("index", "total")), "total"
    )
    return monthly.withColumn("month", make_date("year", col("index") + 1, lit(1)))
