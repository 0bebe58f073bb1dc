"""End-to-end workflows for refreshing the lake and the warehouse.

Stages run sequentially and stop at the first failure. Tables change only once their write completes,
and ingestion is idempotent, so a failed workflow can safely be rerun.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tarnhouse.operators.paging import DEFAULT_INGEST_RULES, IngestRules
from tarnhouse.operators.relational import sort_descending
from tarnhouse.operators.reports import summary_totals
from tarnhouse.plans import etl
from tarnhouse.plans.crawling import crawl_cleaned_tables
from tarnhouse.plans.etl import DEFAULT_CLEANING_RULES, CleaningRules, CleaningRun
from tarnhouse.plans.ingest import ingest_works
from tarnhouse.plans.lake import CLEANED_TABLES, CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.scratch import materialize
from tarnhouse.runtime.session import run_concurrently
from tarnhouse.schemas import FAILED, SUCCESS
from tarnhouse.sources.exports import export_csv, list_completed_exports

SUMMARY_NAME = "crossings_summary"

_REFRESH_STATUS_SCHEMA = "status STRING, failed_stage STRING, exports INT, crossing_rows BIGINT, works_rows BIGINT"
_PUBLISH_STATUS_SCHEMA = (
    "dataset STRING, status STRING, row_count BIGINT, total BIGINT, old_copies INT"
)

logger = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a workflow fails at ``stage``. The original error is chained as ``__cause__``."""

    def __init__(self, stage: str):
        super().__init__(f"The workflow stopped at stage '{stage}'.")
        self.stage = stage


@dataclass(frozen=True)
class RefreshResult:
    """The result of a workflow: ingested work count, cleaning runs by table, and any exported summary and its path."""

    works_ingested: int
    runs: dict[str, CleaningRun]
    summary: DataFrame | None = None
    export: str | None = None


def refresh_lake(
    lake: Lake,
    ingest: IngestRules | None = DEFAULT_INGEST_RULES,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
) -> RefreshResult:
    """Ingest works from any new runs, unless ``ingest`` is None, then rebuild both cleaned tables."""
    ingested_count = 0
    if ingest and lake.has_raw_table("ingest_runs"):
        with _stage("ingest"):
            runs = lake.raw_table("ingest_runs")
            pages = lake.raw_table("api_pages")
            ingested_count = ingest_works(runs, pages, lake.landed_works, ingest)
    return RefreshResult(ingested_count, rebuild_cleaned_tables(lake, cleaning))


def refresh_warehouse(
    lake: Lake,
    ingest: IngestRules | None = DEFAULT_INGEST_RULES,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
) -> RefreshResult:
    """Refresh the lake, update the catalog, and export the crossings summary as a new CSV."""
    result = refresh_lake(lake, ingest, cleaning)
    with _stage("catalog"):
        warehouse = crawl_cleaned_tables(lake)
    with _stage("export"):
        summary, export_path = export_summary(lake, warehouse.table(CROSSINGS_TABLE))
    return replace(result, summary=summary, export=export_path)


def attempt_refresh(
    lake: Lake,
    ingest: IngestRules | None = DEFAULT_INGEST_RULES,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Run :func:`refresh_warehouse`, reporting a stage failure instead of raising it.

    Returns one row with the ``status``, any ``failed_stage``, the number of completed exports, and the
    current row count of each cleaned table (null if the table has never been written).
    """
    try:
        refresh_warehouse(lake, ingest, cleaning)
        status, failed_stage = SUCCESS, None
    except StageFailedError as error:
        logger.warning("%s %s", error, error.__cause__)
        status, failed_stage = FAILED, error.stage
    exports = list_completed_exports(lake.spark, lake.path("results", SUMMARY_NAME))
    row_counts = (
        table.read().count() if table.exists() else None
        for table in map(lake.cleaned, CLEANED_TABLES)
    )
    return create_literal_dataframe(
        lake.spark,
        [(status, failed_stage, len(exports), *row_counts)],
        _REFRESH_STATUS_SCHEMA,
    )


def attempt_publishing(
    lake: Lake, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Rebuild both cleaned tables and report stats from reading each table's path directly as Parquet.

    A rebuild failure is reported in that ``dataset``'s ``status`` instead of raised. ``total`` is the sum of
    crossings or citations, and ``old_copies`` counts the superseded and incomplete versions still in storage.
    """

    def publish(
        name: str,
        job: Callable[[Lake, CleaningRules], CleaningRun],
        measure_column: str,
    ) -> tuple:
        try:
            status = job(lake, rules).record.status
        except Exception as error:
            logger.warning("Publishing %s failed. %s", name, error)
            status = FAILED
        table, stats = lake.cleaned(name), (0, None)
        if filesystem.has_data_files(lake.spark, table.path):
            stats = (
                lake.spark.read.parquet(table.path)
                .agg(count("*"), F.sum(measure_column))
                .first()
            )
        return name, status, *stats, len(table.superseded())

    status_rows = run_concurrently(
        lake.spark,
        partial(publish, CROSSINGS_TABLE, etl.rebuild_crossings, "value"),
        partial(publish, WORKS_TABLE, etl.rebuild_works, "cited_by_count"),
    )
    return create_literal_dataframe(lake.spark, status_rows, _PUBLISH_STATUS_SCHEMA)


def export_summary(lake: Lake, crossings: DataFrame) -> tuple[DataFrame, str]:
    """Export the crossings summary as a new CSV and return the exported rows and their directory."""
    summary = sort_descending(
        materialize(summary_totals(crossings), "summary"), "total_crossings"
    )
    return summary, export_csv(summary, lake.path("results", SUMMARY_NAME))


def rebuild_cleaned_tables(
    lake: Lake, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> dict[str, CleaningRun]:
    """Run both cleaning jobs concurrently and return their results keyed by table name."""

    def run_stage(
        stage: str, job: Callable[[Lake, CleaningRules], CleaningRun]
    ) -> CleaningRun:
        with _stage(stage):
            return job(lake, rules)

    crossings_run, works_run = run_concurrently(
        lake.spark,
        partial(run_stage, etl.CROSSINGS_JOB, etl.rebuild_crossings),
        partial(run_stage, etl.WORKS_JOB, etl.rebuild_works),
    )
    return {CROSSINGS_TABLE: crossings_run, WORKS_TABLE: works_run}


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error
