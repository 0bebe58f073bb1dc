"""Incrementally update the works tables from the feed.

Records can arrive weeks late and must all be processed, so no job here drops rows behind a watermark.
Most jobs keep no streaming state and rely on their target table instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    row_number,
    sha2,
    unhex,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions import work_fields
from tarnhouse.functions.json_text import encode_object
from tarnhouse.operators import cleaning
from tarnhouse.operators.relational import (
    descending_order,
    latest_per_key,
    filter_not_null,
)
from tarnhouse.operators.skew import deduplicate_within_batches
from tarnhouse.operators.work_versions import valid_fetches, last_fetches
from tarnhouse.runtime.session import session_settings
from tarnhouse.schemas import CLEANED_WORK_SCHEMA
from tarnhouse.sources.tables import Table
from tarnhouse.sources.updated_tables import KeyedTable
from tarnhouse.streaming.buffering import BUFFER_SECONDS
from tarnhouse.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    append_to_files,
    for_each_batch,
)

DEDUPE_COLUMNS = ("work_id", "title", "publication_date", "cited_by_count")


def clean_works(
    landed: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean newly landed works and append them as Parquet. The output always matches a full rebuild."""
    return append_to_files(
        cleaning.clean_works(landed), target, checkpoint, every, compression="snappy"
    )


def read_cleaned_works(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by :func:`clean_works`."""
    return spark.read.schema(CLEANED_WORK_SCHEMA).parquet(target)


def dedupe_works(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Append only works that are new, or whose title, date or citation count has changed.

    The state store keeps a 32-byte digest per distinct row, indefinitely by default. A ``horizon`` such as
    ``"31 days"`` bounds the state: a duplicate arriving after it is emitted again. The watermark uses
    processing time rather than ``ingest_ts``, so no record is dropped as late.
    """
    digest = unhex(sha2(encode_object(*DEDUPE_COLUMNS), 256)).alias("digest")
    works = deduplicate_within_batches(
        cleaning.valid_works(feed, *DEDUPE_COLUMNS, digest, "record_id"),
        "digest",
        "record_id",
    )
    if horizon:
        timestamped = works.withColumn("arrived", current_timestamp())
        deduplicated = timestamped.withWatermark(
            "arrived", horizon
        ).dropDuplicatesWithinWatermark(["digest"])
    else:
        deduplicated = works.dropDuplicates(["digest"])
    with session_settings(feed.sparkSession, ROCKSDB_STATE_SETTINGS):
        return append_to_files(
            deduplicated.select(*DEDUPE_COLUMNS),
            target,
            checkpoint,
            every,
            compression="snappy",
        )


def read_distinct_works(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by :func:`dedupe_works`."""
    return read_cleaned_works(spark, target).select(*DEDUPE_COLUMNS)


def latest_works_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`track_latest_works`."""
    return KeyedTable(spark, path, last_fetches)


def track_latest_works(
    feed: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid fetch of each work. A late-arriving record never overwrites a newer one."""
    fetches = valid_fetches(
        feed,
        "title",
        "publication_date",
        "cited_by_count",
        work_fields.open_access_status(),
    )
    return for_each_batch(
        fetches, latest_works_table(feed.sparkSession, target).upsert, checkpoint, every
    )


def arrival_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`monitor_arrivals`.

    Counts only increase, so a window's latest row is the one with the highest record count.
    """
    return KeyedTable(
        spark,
        path,
        lambda windows: latest_per_key(windows, ["window_start"], ["records"]),
    )


def monitor_arrivals(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    seconds: int = BUFFER_SECONDS,
) -> StreamingQuery:
    """Count total and rejected records per ingest-time window, upserting only the windows that changed.

    The state is one small row per window (about 105,000 a year), regardless of feed volume.
    """
    window_stats = feed.groupBy(
        window("ingest_ts", f"{seconds} seconds")["start"].alias("window_start")
    ).agg(
        count("*").alias("records"),
        count_if(~work_fields.is_valid()).alias("rejected"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
    )
    table = arrival_windows_table(feed.sparkSession, target)
    return for_each_batch(window_stats, table.upsert, checkpoint, every, mode="update")


def track_top_cited(
    feed: DataFrame, target: str, checkpoint: str, every: str | None = None, k: int = 20
) -> StreamingQuery:
    """Publish the top ``k`` works by peak citation count after each micro-batch.

    Peak counts never decrease, so an evicted work can only re-enter the top k with a new record.
    The published table is therefore the only state, and records below its cutoff are filtered before the shuffle.
    """
    table = Table(feed.sparkSession, target)
    sort_order = descending_order("peak_citations", "work_id")

    def update_top_k(candidates: DataFrame) -> None:
        if table.exists():
            current_top_k = table.read()
            cutoff = (
                current_top_k.filter(col("place") == k)
                .agg(F.min("peak_citations"))
                .scalar()
            )
            meets_cutoff = coalesce(col("peak_citations") >= cutoff, lit(True))
            candidates = candidates.filter(meets_cutoff).unionByName(
                current_top_k.drop("place")
            )
        top_k = (
            latest_per_key(candidates, ["work_id"], ["peak_citations", "record_id"])
            .orderBy(*sort_order)
            .limit(k)
        )
        table.replace(
            top_k.select(
                row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
            )
        )

    citation_counts = valid_fetches(
        feed, "title", col("cited_by_count").alias("peak_citations")
    ).drop("ingest_ts")
    return for_each_batch(
        filter_not_null(citation_counts, "peak_citations"),
        update_top_k,
        checkpoint,
        every,
    )
