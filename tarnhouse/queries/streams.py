"""Streaming jobs over the raw tables. Each job processes new files incrementally and returns its output table.

Rerunning a job with the same ``lake_root`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from tarnhouse.plans.lake import WORKS_TABLE, Lake
from tarnhouse.sources.json_lines import read_lines
from tarnhouse.sources.tables import Table
from tarnhouse.streaming import buffering, crossings, jobs, landing, pages, works
from tarnhouse.streaming.runner import get_total_input_rows


def stream_land_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land the feed as JSON Lines, partitioned by ingest date."""
    output_path = jobs.LAND_WORKS.catch_up(Lake.over(spark, data_dir, lake_root))
    return landing.read_landed_works(spark, output_path).select(
        "ingest_date",
        "record_id",
        "id",
        "title",
        "publication_date",
        "cited_by_count",
        array_size("authorships").alias("authorship_count"),
    )


def stream_buffer_flush(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Buffer the feed into files holding at most five minutes or 5 MB of data, and list the files."""
    output_path = jobs.BUFFER_WORKS.catch_up(Lake.over(spark, data_dir, lake_root))
    return buffering.describe_buffered_files(spark, output_path)


def stream_feed_to_warehouse(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land and clean the feed, update the warehouse works table, and return it with the landed record count."""
    lake = Lake.over(spark, data_dir, lake_root)
    _, cleaning_query = jobs.feed_to_warehouse(lake)
    # Only this job lands the feed, so the cleaning query has read all of it. Ingest may add its files at any time.
    feed_count = get_total_input_rows(spark, cleaning_query, lake.landed_feed)
    if feed_count is None:
        feed_count = read_lines(spark, lake.landed_feed).count()
    landed_count = feed_count + read_lines(spark, lake.landed_works).count()
    return (
        lake.warehouse()
        .table(WORKS_TABLE)
        .withColumn("records_landed", lit(landed_count).cast("bigint"))
    )


def stream_dedupe_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate the feed, emitting only new works and changes to titles, dates or citation counts."""
    output_path = jobs.DEDUPE_WORKS.catch_up(Lake.over(spark, data_dir, lake_root))
    return works.read_distinct_works(spark, output_path)


def stream_latest_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain a table with the latest state of each work."""
    output_path = jobs.LATEST_WORKS.catch_up(Lake.over(spark, data_dir, lake_root))
    return works.latest_works_table(spark, output_path).read()


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count total and rejected feed records per five-minute arrival window."""
    output_path = jobs.ARRIVALS.catch_up(Lake.over(spark, data_dir, lake_root))
    return works.arrival_windows_table(spark, output_path).read()


def stream_top_cited(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain a table of the 20 most-cited works."""
    output_path = jobs.TOP_CITED.catch_up(Lake.over(spark, data_dir, lake_root))
    return Table(spark, output_path).read().drop("record_id")


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track which ingest runs have received all their API pages."""
    output_path = jobs.PAGING.catch_up(Lake.over(spark, data_dir, lake_root))
    return pages.progress_table(spark, output_path).read()


def stream_clean_crossings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Update the cleaned crossings, partitioned by year, without reprocessing old files."""
    output_path = jobs.CLEAN_CROSSINGS.catch_up(Lake.over(spark, data_dir, lake_root))
    return crossings.read_cleaned(spark, output_path)


def stream_crossings_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally update the charting summary table."""
    output_path = jobs.SUMMARY.catch_up(Lake.over(spark, data_dir, lake_root))
    return Table(spark, output_path).read()
