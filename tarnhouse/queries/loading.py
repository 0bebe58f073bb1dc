"""Ingestion, cleaning and upsert jobs. Each job returns its output, read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tarnhouse.operators import cleaning
from tarnhouse.operators.reports import SUMMARY_KEY
from tarnhouse.plans import compaction, etl, ingest, updates, workflow
from tarnhouse.plans.lake import CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.runtime.filesystem import unique_name
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.schemas import RUN_LOG_SCHEMA
from tarnhouse.sources.ingested import IngestedWorks

_WORK_CORE_COLUMNS = ("id", "title", "publication_date", "doi", "cited_by_count")


def clean_crossings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the typed crossings table from the raw counts."""
    return etl.rebuild_crossings(Lake.over(spark, data_dir, lake_root)).table.read()


def clean_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the flattened works table from the nested feed."""
    return etl.rebuild_works(Lake.over(spark, data_dir, lake_root)).table.read()


def log_cleaning_runs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run both cleaning jobs and return the records they appended to the run log.

    If the log does not exist yet, it is first seeded with the historical records in ``job_runs``.
    """
    lake = Lake.over(spark, data_dir, lake_root)
    if not lake.run_log.exists():
        lake.run_log.append(lake.raw_table("job_runs"))
    runs = workflow.rebuild_cleaned_tables(lake)
    new_records_df = create_literal_dataframe(
        spark, [run.record for run in runs.values()], RUN_LOG_SCHEMA
    )
    return lake.run_log.read().join(new_records_df, new_records_df.columns, "semi")


def ingest_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest up to 200 recent works per run into the raw zone."""
    lake = Lake.over(spark, data_dir, lake_root)
    ingest.ingest_works(
        lake.raw_table("ingest_runs"), lake.raw_table("api_pages"), lake.landed_works
    )
    landed_df = IngestedWorks(spark, lake.landed_works).read()
    return landed_df.select(
        "run_id",
        "position",
        *_WORK_CORE_COLUMNS,
        array_size("authorships").alias("authorship_count"),
    )


def backfill_from_pages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill all works from the stored API pages, including those outside a run's date window or record limit."""
    lake = Lake.over(spark, data_dir, lake_root)
    works_df = ingest.backfill_from_pages(
        lake.raw_table("api_pages"), lake.path("processed", "backfills", unique_name())
    )
    return works_df.select(
        "run_id",
        "page_no",
        "position",
        *_WORK_CORE_COLUMNS,
        "open_access.is_oa",
        array_size("authorships").alias("authorship_count"),
        array_size("concepts").alias("concept_count"),
    )


def refresh_lake(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest new works, rebuild both cleaned tables, and return record counts per table."""
    result = workflow.refresh_lake(Lake.over(spark, data_dir, lake_root))
    ingested_counts = {CROSSINGS_TABLE: 0, WORKS_TABLE: result.works_ingested}
    counts = [
        (
            name,
            ingested_counts[name],
            run.record.records_processed,
            run.record.records_cleaned,
            run.record.status,
        )
        for name, run in result.runs.items()
    ]
    return create_literal_dataframe(
        spark,
        counts,
        "dataset STRING, records_ingested BIGINT, records_processed BIGINT, records_cleaned BIGINT, status STRING",
    )


def compact_landed_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write a compacted copy of the feed's small files by delivery date and return daily statistics."""
    lake = Lake.over(spark, data_dir, lake_root)
    output_path = lake.path("processed", "compacted_works", unique_name())
    return compaction.compact_landed_files(
        lake.raw_table("work_json_lines"), output_path
    )


def merge_crossing_revisions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert corrections and new months into the crossings table, loading historical data first if needed."""
    lake = Lake.over(spark, data_dir, lake_root)
    revised_crossings = updates.RevisedCrossings(
        spark, lake.path("cleaned", "revised_crossings")
    )
    if not revised_crossings.table.exists():
        revised_crossings.load(
            cleaning.clean_crossings(lake.raw_table("crossings_raw"))
        )
    revised_crossings.merge(lake.raw_table("crossing_revisions"))
    return revised_crossings.read()


def update_summary_from_revisions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply revisions to the charting summary table and return each group's metrics before and after."""
    lake = Lake.over(spark, data_dir, lake_root)
    summary_table = lake.cleaned("revised_summary")
    history_df = cleaning.clean_crossings(lake.raw_table("crossings_raw"))
    updates.update_summary(
        summary_table, history_df, lake.raw_table("crossing_revisions")
    )
    return summary_table.read().select(
        *SUMMARY_KEY, "rows_before", "rows_after", "total_before", "total_after"
    )


def upsert_latest_works(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed in batches into a table holding the latest record for each work."""
    lake = Lake.over(spark, data_dir, lake_root)
    latest_works = updates.LatestWorks(spark, lake.path("cleaned", "latest_works"))
    for batch_df in updates.split_by_arrival_time(lake.raw_table("works_raw"), batches):
        latest_works.merge(batch_df)
    return latest_works.read()
