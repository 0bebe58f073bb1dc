"""Border crossing reports. Each cleans the raw counts on read and scans only the columns it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.models import forecast, seasons
from tarnhouse.operators import reports, series, sketches, traffic
from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.sources.raw_tables import read_raw_table

FIRST_FORECAST_MONTH = date(2025, 4, 1)


def _load_cleaned_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_crossings(read_raw_table(spark, data_dir, "crossings_raw"))


def yearly_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total crossings per year, oldest first."""
    return reports.yearly_crossings(_load_cleaned_crossings(spark, data_dir))


def busiest_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ports by all-time crossings."""
    return reports.busiest_ports(_load_cleaned_crossings(spark, data_dir))


def yearly_by_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total volume, port count and mean crossing count per year and border."""
    return reports.yearly_by_border(_load_cleaned_crossings(spark, data_dir))


def crossings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by state, border and measure in descending order, without exporting them."""
    return reports.crossings_summary(_load_cleaned_crossings(spark, data_dir))


def crossings_summary_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of subtotals over state, border and measure for dashboard drill-downs."""
    return reports.crossings_summary_slices(_load_cleaned_crossings(spark, data_dir))


def border_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each border's yearly growth, share of total traffic and peak year."""
    return traffic.border_yearly_trend(_load_cleaned_crossings(spark, data_dir))


def top_ports_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ports per year and measure, with their prior-year rank."""
    return traffic.top_ports_per_year(_load_cleaned_crossings(spark, data_dir))


def port_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per port and measure, with trailing 12-month and same-month prior-year totals."""
    return series.port_trailing_year_totals(_load_cleaned_crossings(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's traffic relative to the monthly mean, per border and measure."""
    return traffic.seasonal_index(_load_cleaned_crossings(spark, data_dir))


def port_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each port's monthly reporting, which could be mistaken for drops in traffic."""
    return series.port_reporting_gaps(_load_cleaned_crossings(spark, data_dir))


def port_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with each port's active period, volume and latest location."""
    return traffic.port_directory(_load_cleaned_crossings(spark, data_dir))


def port_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a port's traffic was far above or below its seasonal baseline."""
    return series.port_outlier_months(_load_cleaned_crossings(spark, data_dir))


def approx_crossing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of crossing counts per border and measure."""
    return sketches.crossing_quantiles(_load_cleaned_crossings(spark, data_dir))


def forecast_port_traffic(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return a 12-month forecast for each port and measure, alongside the actuals."""
    return forecast.forecast_port_traffic(
        _load_cleaned_crossings(spark, data_dir), first_month
    )


def cluster_port_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traffic series into four groups by seasonal profile."""
    return seasons.cluster_port_seasons(_load_cleaned_crossings(spark, data_dir))
