"""Land the live feed in the raw zone as JSON Lines, without cleaning or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.json_text import ENCODING_OPTIONS
from tarnhouse.schemas import FETCHED_WORK_SCHEMA
from tarnhouse.streaming.runner import append_to_files


def land_works(
    feed: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append every record to its ``ingest_date`` partition.

    Each micro-batch is rebalanced by date first, so a few late records for a date produce one file instead
    of one per task, and a skewed date is split across many tasks.
    """
    rebalanced = feed.withColumn("ingest_date", to_date("ingest_ts")).hint(
        "rebalance", "ingest_date"
    )
    return append_to_files(
        rebalanced,
        target,
        checkpoint,
        every,
        "json",
        ("ingest_date",),
        **ENCODING_OPTIONS,
    )


def read_landed_works(spark: SparkSession, target: str) -> DataFrame:
    """Read the landed records, including the ``ingest_date`` partition column."""
    return spark.read.schema(f"{FETCHED_WORK_SCHEMA}, ingest_date DATE").json(target)
