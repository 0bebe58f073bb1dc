"""Incrementally update the cleaned counts and the charting summary from crossing uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.operators.reports import SUMMARY_KEY, total_crossings
from tarnhouse.plans.updates import YEAR_COLUMN, rebalance_by_year
from tarnhouse.schemas import CLEANED_CROSSING_SCHEMA
from tarnhouse.sources.tables import Table
from tarnhouse.streaming.runner import append_to_files, for_each_batch


def append_cleaned(
    uploads: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean and append each micro-batch of crossings, partitioned by year. The rows always match a full rebuild."""
    cleaned = rebalance_by_year(
        clean_crossings(uploads).withColumn(YEAR_COLUMN, year("date"))
    )
    return append_to_files(
        cleaned,
        target,
        checkpoint,
        every,
        partition_by=(YEAR_COLUMN,),
        compression="snappy",
    )


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by :func:`append_cleaned`, including the ``year`` partition column."""
    return spark.read.schema(f"{CLEANED_CROSSING_SCHEMA}, {YEAR_COLUMN} INT").parquet(
        target
    )


def track_summary(
    uploads: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate raw crossings into running totals and overwrite the summary table after each micro-batch.

    The streaming state is just the summary (one row per state, border and measure), so late data is never dropped.
    """
    summary = (
        clean_crossings(uploads)
        .groupBy(*SUMMARY_KEY)
        .agg(
            total_crossings(),
            count("*").alias("row_count"),
            F.max("date").alias("last_date"),
        )
    )
    return for_each_batch(
        summary,
        Table(uploads.sparkSession, target).replace,
        checkpoint,
        every,
        mode="complete",
    )
