"""Jobs that partition stored tables and update them incrementally."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    floor,
    lit,
    octet_length,
    year,
    zeroifnull,
)

from tarnhouse.functions.dates import epoch_seconds, from_epoch_seconds
from tarnhouse.operators import revisions
from tarnhouse.operators.work_versions import merge_work_states, work_states
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics
from tarnhouse.sources.tables import Table
from tarnhouse.sources.updated_tables import KeyedTable, PartitionedTable

YEAR_COLUMN = "year"

# A merge broadcasts its revision keys if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASH_ENTRY = 128


def rebalance_by_year(rows: DataFrame) -> DataFrame:
    """Rebalance rows before writing, so a small year produces one file and a large one is split across tasks."""
    return rows.hint("rebalance", YEAR_COLUMN)


def with_year(rows: DataFrame, date_column: str) -> DataFrame:
    """Derive ``year`` from ``date_column``. An existing ``year`` column is renamed with a numeric suffix."""
    unused_name = next(
        name
        for suffix in count(2)
        if (name := f"{YEAR_COLUMN}_{suffix}") not in rows.columns
    )
    return rows.withColumnRenamed(YEAR_COLUMN, unused_name).withColumn(
        YEAR_COLUMN, year(date_column)
    )


def write_by_year(rows: DataFrame, date_column: str, path: str) -> Table:
    """Overwrite the table at ``path``, partitioning by ``year`` to enable partition pruning."""
    table = Table(rows.sparkSession, path, YEAR_COLUMN)
    table.replace(rebalance_by_year(with_year(rows, date_column)))
    return table


class RevisedCrossings:
    """A year-partitioned crossings table that supports upserts. A merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, YEAR_COLUMN)

    def load(self, history: DataFrame) -> None:
        """Overwrite the table with cleaned crossings, writing the year partitions without a shuffle."""
        self.table.replace(
            with_year(revisions.with_null_revision_columns(history), "date")
        )

    def merge(self, raw_revisions: DataFrame) -> None:
        """Upsert corrections and new months. Merges are idempotent and order-independent.

        If the revision keys are small enough to broadcast, the history is rewritten without a shuffle.
        """
        latest = revisions.get_latest_revisions(raw_revisions).withColumn(
            YEAR_COLUMN, year("date")
        )
        key_bytes = (
            octet_length(concat_ws(",", *revisions.REPORT_KEY)) + _BYTES_PER_HASH_ENTRY
        )
        latest, metrics = materialize_with_metrics(
            latest, "revisions", years=collect_set(YEAR_COLUMN), size=F.sum(key_bytes)
        )
        if not metrics["years"]:
            return
        affected = self.table.read().filter(col(YEAR_COLUMN).isin(metrics["years"]))
        if metrics["size"] <= MAX_BROADCAST_BYTES:
            unmatched = revisions.unmatched_history(affected, latest, is_broadcast=True)
        else:
            unmatched = rebalance_by_year(revisions.unmatched_history(affected, latest))
        merged_revisions = rebalance_by_year(
            revisions.merge_latest_revisions(affected, latest)
        )
        self.table.replace_partitions(unmatched.unionByName(merged_revisions))

    def read(self) -> DataFrame:
        """Return the cleaned columns, plus ``revision_id`` for rows that came from a revision."""
        return self.table.read().drop("uploaded_at", YEAR_COLUMN)


def update_summary(
    summary: Table, history: DataFrame, raw_revisions: DataFrame
) -> None:
    """Apply all revisions to date to the charting summary, initializing it from ``history`` if it does not exist."""
    if not summary.exists():
        summary.replace(revisions.summarize_history(history))
    latest = materialize(revisions.get_latest_revisions(raw_revisions), "revisions")
    summary.replace(revisions.revise_summary(summary.read(), history, latest))


class LatestWorks:
    """A table with one row per work. Batch upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, merge_work_states)

    def merge(self, raw_batch: DataFrame) -> None:
        self.table.upsert(work_states(raw_batch))

    def read(self) -> DataFrame:
        """Return the cleaned columns of each work's latest fetch, with ``first_seen`` and ``last_seen`` timestamps."""
        return (
            self.table.read()
            .withColumn("last_seen", col("ingest_ts"))
            .drop("ingest_ts", "record_id")
        )


def split_by_arrival_time(
    raw_works: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split a feed backlog into equal ``ingest_ts`` intervals, so progress is committed after each merge."""
    ingest_seconds = floor(epoch_seconds(col("ingest_ts"))).cast("bigint")
    min_ts, max_ts = raw_works.agg(
        zeroifnull(F.min(ingest_seconds)), zeroifnull(F.max(ingest_seconds))
    ).first()
    interval_seconds = (max_ts - min_ts) // num_batches + 1
    for start in range(min_ts, max_ts + 1, interval_seconds):
        lower, upper = (
            from_epoch_seconds(lit(bound))
            for bound in (start, start + interval_seconds)
        )
        yield raw_works.filter((col("ingest_ts") >= lower) & (col("ingest_ts") < upper))
