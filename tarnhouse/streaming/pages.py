"""Track pagination progress per run from API pages that may be duplicated or arrive out of order."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.operators.paging import summarize_pages, paging_progress
from tarnhouse.operators.relational import latest_per_key
from tarnhouse.operators.skew import join_skewed
from tarnhouse.runtime.scratch import cached
from tarnhouse.sources.updated_tables import KeyedTable
from tarnhouse.streaming.runner import for_each_batch

# Page summaries are partitioned by ranges of consecutive run IDs, wrapping around after the last partition.
RUNS_PER_FOLDER, FOLDERS = 1024, 4096


def progress_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the per-run table maintained by :func:`track_paging`. A run's latest row has the most pages."""
    return KeyedTable(
        spark,
        posixpath.join(target, "runs"),
        lambda runs: latest_per_key(runs, ["run_id"], ["pages"]),
    )


def track_paging(
    pages: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each run's page counts and completeness.

    Each response body is parsed once. Its summary is appended to the run's partition rather than kept in
    per-run state, where a long run would have to fit in one task. A micro-batch reads only the partitions of
    affected runs. A replayed batch appends its summaries again, and they are deduplicated like any other page.
    """
    spark = pages.sparkSession
    summaries_path = posixpath.join(target, "pages")
    progress = progress_table(spark, target)
    partition_col = pmod(floor(col("run_id") / RUNS_PER_FOLDER), lit(FOLDERS)).alias(
        "folder"
    )

    def upsert_progress(batch_df: DataFrame) -> None:
        with cached(batch_df):
            batch_df.select("*", partition_col).hint(
                "rebalance", "folder"
            ).write.parquet(summaries_path, "append", "folder")
            partition_paths = [
                f"{summaries_path}/folder={value}"
                for (value,) in batch_df.select(partition_col).distinct().collect()
            ]
            summaries = (
                spark.read.schema(batch_df.schema).parquet(*partition_paths)
                if partition_paths
                else batch_df
            )
            affected_run_pages = join_skewed(
                summaries, batch_df.select("run_id").distinct(), ["run_id"], "semi"
            ).distinct()
            with cached(affected_run_pages):
                progress.upsert(paging_progress(affected_run_pages))

    return for_each_batch(summarize_pages(pages), upsert_progress, checkpoint, every)
