import re

import pytest

from tarnhouse.plans import workflow
from tarnhouse.plans.etl import CleaningRules
from tarnhouse.plans.lake import CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.queries import loading
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.sources.exports import list_completed_exports
from tests.rows import write_file
from tests.support import assert_same_rows, connect_duckdb


def count_published_outputs(lake: Lake) -> tuple[int, int, int]:
    """Return the row counts of the crossings and works catalog tables, and the number of completed exports."""
    exports = list_completed_exports(
        lake.spark, lake.path("results", workflow.SUMMARY_NAME)
    )
    return *(
        lake.warehouse().table(name).count() for name in (CROSSINGS_TABLE, WORKS_TABLE)
    ), len(exports)


def test_second_refresh_adds_export_but_no_rows(lake):
    assert [workflow.refresh_warehouse(lake).works_ingested for _ in range(2)] == [3, 0]
    assert count_published_outputs(lake) == (2, 4, 2)
    counts_df = lake.run_log.read().select(
        "job_id", "records_processed", "records_cleaned"
    )
    assert_same_rows(counts_df, [("border-clean", 3, 2), ("works-clean", 5, 4)] * 2)


@pytest.mark.parametrize(
    ("table", "stage"),
    [
        ("crossings_raw", "border-clean"),
        ("works_raw", "works-clean"),
        ("ingest_runs", "ingest"),
    ],
)
def test_failed_stage_preserves_published_outputs_and_rerun_recovers(
    lake, tmp_path, table, stage
):
    workflow.refresh_warehouse(lake)
    # Add a synthetic corrupt file so that the stage fails during task execution.
    corrupt_file = tmp_path / "raw" / f"{table}.parquet" / "corrupt.parquet"
    write_file(corrupt_file, "not parquet at all")
    with pytest.raises(workflow.StageFailedError) as exc_info:
        workflow.refresh_warehouse(lake)

    assert exc_info.value.stage == stage
    assert count_published_outputs(lake) == (2, 4, 1)
    failed_runs = (
        lake.run_log.read().filter("status = 'FAILED'").select("job_id").collect()
    )
    assert failed_runs == ([] if stage == "ingest" else [(stage,)])

    corrupt_file.unlink()
    workflow.refresh_warehouse(lake)
    assert count_published_outputs(lake) == (2, 4, 2)


def test_new_runs_are_appended_to_existing_run_log(spark, data_dir, tmp_path):
    new_runs = loading.log_cleaning_runs(spark, data_dir, str(tmp_path)).collect()

    def fetch_rows(sql: str) -> list:
        return connect_duckdb(data_dir).sql(sql).fetchall()

    assert sorted(
        (r.job_id, r.records_processed, r.records_cleaned, r.status) for r in new_runs
    ) == [
        (
            "border-clean",
            len(fetch_rows("FROM crossings_raw")),
            len(fetch_rows(load_expected_sql("clean_crossings"))),
            "SUCCESS",
        ),
        (
            "works-clean",
            len(fetch_rows("FROM works_raw")),
            len(fetch_rows(load_expected_sql("clean_works"))),
            "SUCCESS",
        ),
    ]
    for record in new_runs:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", record.run_timestamp)
        assert re.fullmatch(r"\d+\.\d\d", record.processing_duration_seconds)
        assert record.source_file.startswith(data_dir)
    assert_same_rows(
        Lake(spark, str(tmp_path)).run_log.read(),
        [*fetch_rows("FROM job_runs"), *new_runs],
    )


def test_run_with_excessive_row_loss_does_not_replace_table(lake, tmp_path):
    strict_rules = CleaningRules(min_kept_share=0.6)
    assert workflow.attempt_refresh(lake, cleaning=strict_rules).collect() == [
        ("SUCCESS", None, 1, 2, 4)
    ]

    short_month_rows = [
        f"{month} 2020,Cedar,1" for month in ("Mar", "Apr", "May", "Jun")
    ]
    write_file(
        tmp_path / "raw" / "crossings" / "later.csv",
        "Date,Port Name,Value",
        *short_month_rows,
    )
    assert workflow.attempt_refresh(lake, None, strict_rules).collect() == [
        ("FAILED", "border-clean", 1, 2, 4)
    ]

    extended_rules = CleaningRules(
        (*strict_rules.date_formats, "MMM yyyy"), strict_rules.min_kept_share
    )
    assert workflow.attempt_refresh(lake, None, extended_rules).collect() == [
        ("SUCCESS", None, 2, 6, 4)
    ]


def test_refresh_of_empty_lake_reports_failure(spark, tmp_path):
    assert workflow.attempt_refresh(Lake(spark, str(tmp_path))).collect() == [
        ("FAILED", "border-clean", 0, None, None)
    ]
