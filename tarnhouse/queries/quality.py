"""Data quality checks for the raw data and health checks for the runs that loaded it."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators import (
    expectations,
    feed_health,
    paging,
    port_names,
    profiling,
    quarantine,
    revisions,
    run_health,
    schema_inference,
)
from tarnhouse.operators.cleaning import clean_crossings, clean_works
from tarnhouse.operators.relational import union_labelled
from tarnhouse.plans.lake import CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.runtime.scratch import materialize
from tarnhouse.sources.raw_tables import read_raw_table


def quarantine_crossings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine crossing rows that cleaning drops or nulls out, and return them with the reason."""
    table = Lake.over(spark, data_dir, lake_root).staged("quarantined_crossings")
    table.replace(
        quarantine.find_invalid_crossings(
            read_raw_table(spark, data_dir, "crossings_raw")
        )
    )
    return table.read().drop("border", "latitude", "longitude", "point_text")


def rescue_crossings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store and return quarantined counts recovered by lenient parsing. All totals currently exclude them."""
    table = Lake.over(spark, data_dir, lake_root).staged("rescued_crossings")
    invalid_df = quarantine.find_invalid_crossings(
        read_raw_table(spark, data_dir, "crossings_raw")
    )
    table.replace(quarantine.recover_crossings(invalid_df))
    return table.read()


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that do not match their file's header, and return them with their source location."""
    table = Lake.over(spark, data_dir, lake_root).staged("quarantined_csv_lines")
    table.replace(
        quarantine.find_malformed_csv_lines(
            read_raw_table(spark, data_dir, "crossing_csv_lines")
        )
    )
    return table.read()


def quarantine_work_lines(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine JSON lines that cleaning rejects, and return them with their source location and the reason."""
    table = Lake.over(spark, data_dir, lake_root).staged("quarantined_work_lines")
    table.replace(
        quarantine.find_rejected_work_lines(
            read_raw_table(spark, data_dir, "work_json_lines")
        )
    )
    return table.read()


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each uploaded CSV file to expose differences between uploads."""
    return schema_inference.infer_csv_schemas(
        read_raw_table(spark, data_dir, "crossing_csv_lines")
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the landed JSON files: the fields, their types and the dates they appeared."""
    return schema_inference.json_field_drift(
        read_raw_table(spark, data_dir, "work_json_lines")
    )


def check_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that violate each data quality expectation."""
    crossings_df = clean_crossings(read_raw_table(spark, data_dir, "crossings_raw"))
    works_df = clean_works(read_raw_table(spark, data_dir, "works_raw"))
    results = {
        CROSSINGS_TABLE: expectations.evaluate_expectations(
            crossings_df, expectations.crossing_expectations()
        ),
        WORKS_TABLE: expectations.evaluate_expectations(
            works_df, expectations.work_expectations()
        ),
    }
    return union_labelled("table_name", results)


def resolve_port_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each port name variant to its canonical name and state so that port totals are not split."""
    return port_names.resolve_port_names(
        read_raw_table(spark, data_dir, "crossings_raw")
    )


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision that a merge would apply, along with the count it would replace."""
    history_df = clean_crossings(read_raw_table(spark, data_dir, "crossings_raw"))
    latest_revisions_df = revisions.get_latest_revisions(
        read_raw_table(spark, data_dir, "crossing_revisions")
    )
    return revisions.revision_audit(
        history_df, materialize(latest_revisions_df, "revisions")
    )


def crossing_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date format, including rows recoverable by accepting abbreviated month names."""
    return profiling.profile_date_formats(
        read_raw_table(spark, data_dir, "crossings_raw")
    )


def crossing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode frequency of each raw crossing column."""
    return profiling.column_profile(read_raw_table(spark, data_dir, "crossings_raw"))


def repeated_crossing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate crossing reports and measure how much they inflate the totals."""
    return profiling.find_duplicate_crossing_reports(
        clean_crossings(read_raw_table(spark, data_dir, "crossings_raw"))
    )


def point_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per port, whether the point column that cleaning drops is redundant with the coordinates."""
    return profiling.point_coordinate_check(
        read_raw_table(spark, data_dir, "crossings_raw")
    )


def work_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records missing each field, per day."""
    return feed_health.work_field_coverage(read_raw_table(spark, data_dir, "works_raw"))


def refetch_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of feed records that are refetches of previously seen works."""
    return feed_health.refetch_rate_by_day(read_raw_table(spark, data_dir, "works_raw"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much late data each candidate watermark delay could drop, to help choose one."""
    return feed_health.feed_lateness(read_raw_table(spark, data_dir, "works_raw"))


def ingest_run_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each ingest run's record limit was used by new works."""
    runs_df, pages_df = (
        read_raw_table(spark, data_dir, name) for name in ("ingest_runs", "api_pages")
    )
    return feed_health.ingest_run_novelty(runs_df, pages_df)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingest run: status, works ingested, date window and stop reason."""
    runs_df, pages_df = (
        read_raw_table(spark, data_dir, name) for name in ("ingest_runs", "api_pages")
    )
    return paging.ingest_run_summary(runs_df, pages_df)


def missed_ingest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly ingest schedule."""
    return run_health.missed_ingest_hours(
        read_raw_table(spark, data_dir, "ingest_runs")
    )


def run_log_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily runs, failures, row counts and durations for each cleaning job."""
    return run_health.run_log_daily_health(read_raw_table(spark, data_dir, "job_runs"))


def latest_run_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each source's cleaned data and the failure count since its last successful run."""
    return run_health.latest_run_per_source(read_raw_table(spark, data_dir, "job_runs"))


def run_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that dropped far more rows than is typical for their source."""
    return run_health.detect_row_loss(read_raw_table(spark, data_dir, "job_runs"))
