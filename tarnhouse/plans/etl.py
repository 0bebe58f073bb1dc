"""ETL jobs that read raw data, clean it, overwrite the cleaned table and log the run."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tarnhouse.functions.dates import CROSSING_DATE_FORMATS
from tarnhouse.operators.cleaning import clean_crossings, clean_works
from tarnhouse.plans.lake import (
    CLEANED_TABLES,
    CROSSINGS_TABLE,
    WORKS_TABLE,
    Lake,
    LazySource,
)
from tarnhouse.plans.updates import YEAR_COLUMN, rebalance_by_year, with_year
from tarnhouse.schemas import FAILED, SUCCESS, WORK_SCHEMA
from tarnhouse.sources.csv_uploads import read_crossing_uploads
from tarnhouse.sources.json_lines import read_json_tree
from tarnhouse.sources.run_log import RunLog, RunRecord
from tarnhouse.sources.tables import Table

CROSSINGS_JOB = "border-clean"
WORKS_JOB = "works-clean"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRules:
    """Accepted crossing date formats and the minimum fraction of input rows that a run must retain.

    An upload with an unexpected date format silently loses most of its rows. Set ``min_kept_share``
    to fail such a run instead of overwriting a good table. Set ``by_year`` to partition tables by
    year, which enables partition pruning for reports over a range of years.
    """

    date_formats: Sequence[str] = CROSSING_DATE_FORMATS
    min_kept_share: float = 0.0
    by_year: bool = False


DEFAULT_CLEANING_RULES = CleaningRules()


class ExcessiveRowLossError(RuntimeError):
    """Raised when a cleaning run drops more rows than its rules allow."""


@dataclass(frozen=True)
class CleaningRun:
    """The result of a successful run: its log record, output table, and raw and cleaned schemas."""

    record: RunRecord
    table: Table
    raw_schema: StructType
    cleaned_schema: StructType

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Read up to ``num_rows`` arbitrary rows from the output table."""
        return self.table.read().limit(num_rows)

    def headline(self) -> str:
        """Return a one-line summary of the row counts."""
        return f"{self.record.job_id} kept {self.record.records_cleaned} of {self.record.records_processed} rows"

    def report(self) -> str:
        """Return a human-readable report with the row counts, both schemas and a preview."""
        return "\n".join(
            [
                self.headline(),
                f"Raw schema: {self.raw_schema.treeString()}",
                f"Cleaned schema: {self.cleaned_schema.treeString()}",
                *(str(row.asDict()) for row in self.preview().collect()),
            ]
        )


def run_cleaning(
    job_id: str,
    source: LazySource,
    clean: Callable[[DataFrame], DataFrame],
    target_path: str,
    log: RunLog,
    min_kept_share: float = 0.0,
    date_column: str | None = None,
) -> CleaningRun:
    """Overwrite ``target_path`` with the cleaned source, counting input and output rows in the same pass.

    If ``date_column`` is set, the table is partitioned by the year of that column.
    On error, log the run as failed and re-raise, leaving the target unchanged.
    """
    start_time = time.monotonic()
    table = Table(log.spark, target_path, YEAR_COLUMN if date_column else None)
    input_stats = Observation()
    output_stats = Observation()
    row_count = count("*").alias("rows")

    def check_row_loss() -> None:
        if output_stats.get["rows"] < min_kept_share * input_stats.get["rows"]:
            raise ExcessiveRowLossError(
                f"{job_id} kept only {output_stats.get['rows']} of {input_stats.get['rows']} rows."
            )

    try:
        raw = source.read()
        cleaned = clean(raw.observe(input_stats, row_count))
        observed = cleaned.observe(output_stats, row_count)
        if date_column:
            # Spark optimizes away an empty shuffle, which also discards the metrics observed upstream.
            observed = (
                with_year(observed, date_column)
                if cleaned.isEmpty()
                else rebalance_by_year(with_year(observed, date_column))
            )
        table.replace(observed, check_row_loss)
    except Exception:
        log.record(job_id, source.path, FAILED, time.monotonic() - start_time)
        raise
    record = log.record(
        job_id,
        source.path,
        SUCCESS,
        time.monotonic() - start_time,
        input_stats.get["rows"],
        output_stats.get["rows"],
    )
    run = CleaningRun(record, table, raw.schema, cleaned.schema)
    logger.info(run.headline())
    return run


def crossings_csv_etl(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    log_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> CleaningRun:
    """Clean the CSV uploads under ``source_path`` into the table at ``target_path``. Unknown columns pass through."""
    source = LazySource(source_path, partial(read_crossing_uploads, spark, source_path))
    return _clean_crossings(source, target_path, RunLog(spark, log_path), rules)


def works_json_etl(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    log_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> CleaningRun:
    """Read JSON Lines recursively from ``source_path`` and flatten them into the table at ``target_path``.

    The raw and cleaned schemas and five cleaned rows are written to the application log.
    """
    source = LazySource(
        source_path, partial(read_json_tree, spark, source_path, WORK_SCHEMA)
    )
    run = _clean_works(source, target_path, RunLog(spark, log_path), rules)
    logger.info(run.report())
    return run


def rebuild_crossings(
    lake: Lake, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> CleaningRun:
    """Run a full refresh of the cleaned crossings table from the lake's raw zone."""
    run = _clean_crossings(
        lake.raw_crossings(), lake.cleaned(CROSSINGS_TABLE).path, lake.run_log, rules
    )
    lake.refresh_listing(CROSSINGS_TABLE)
    return run


def rebuild_works(
    lake: Lake, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> CleaningRun:
    """Run a full refresh of the cleaned works table from the lake's raw zone."""
    run = _clean_works(
        lake.raw_works(), lake.cleaned(WORKS_TABLE).path, lake.run_log, rules
    )
    lake.refresh_listing(WORKS_TABLE)
    return run


def _clean_crossings(
    source: LazySource, target_path: str, log: RunLog, rules: CleaningRules
) -> CleaningRun:
    clean = partial(clean_crossings, date_formats=rules.date_formats)
    date_column = CLEANED_TABLES[CROSSINGS_TABLE] if rules.by_year else None
    return run_cleaning(
        CROSSINGS_JOB,
        source,
        clean,
        target_path,
        log,
        rules.min_kept_share,
        date_column,
    )


def _clean_works(
    source: LazySource, target_path: str, log: RunLog, rules: CleaningRules
) -> CleaningRun:
    date_column = CLEANED_TABLES[WORKS_TABLE] if rules.by_year else None
    return run_cleaning(
        WORKS_JOB,
        source,
        clean_works,
        target_path,
        log,
        rules.min_kept_share,
        date_column,
    )
