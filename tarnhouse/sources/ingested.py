"""Ingested works in the landing zone, and the ledger that tracks which of them are accepted.

Each ingest call adds one numbered delivery: JSON Lines files, plus a hidden directory of ledger rows for the
affected runs. A single rename commits both. Landed files are immutable, so when a late-arriving page shifts
a run's cap or stopping point, the works past the new cutoff are withdrawn (soft-deleted) through the ledger.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from tarnhouse.operators.paging import PAGE_KEY
from tarnhouse.operators.relational import latest_per_key
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import run_concurrently
from tarnhouse.schemas import INGESTED_WORK_SCHEMA, LEDGER_SCHEMA, WORK_SCHEMA
from tarnhouse.sources.json_lines import append_json_lines, read_json_tree

_LEDGER_PATH = "_ledger/pages"
_WITHDRAWALS_MARKER = "_withdrawals"


@dataclass(frozen=True)
class IngestedWorks:
    """Reads and writes the deliveries under ``landing``, which may also hold JSON Lines files from other sources."""

    spark: SparkSession
    landing: str

    def exist(self) -> bool:
        return bool(self._deliveries())

    def ledger(self) -> DataFrame:
        """Return each page's latest ledger row: its metadata and its accepted (``takes``) and ``landed`` counts."""
        if not (
            ledger_paths := [
                posixpath.join(delivery, _LEDGER_PATH)
                for delivery in self._deliveries()
            ]
        ):
            return create_literal_dataframe(self.spark, [], LEDGER_SCHEMA)
        ledger_df = self.spark.read.schema(f"{LEDGER_SCHEMA}, delivery INT").parquet(
            *ledger_paths
        )
        return (
            latest_per_key(ledger_df, PAGE_KEY, ["delivery"])
            if len(ledger_paths) > 1
            else ledger_df
        ).drop("delivery")

    def deliver(
        self,
        works_df: DataFrame,
        ledger_df: DataFrame,
        has_withdrawals: bool,
        records_per_file: int,
    ) -> None:
        """Append works and ledger rows atomically. Set ``has_withdrawals`` if any page now has ``takes < landed``."""
        delivery_number = len(self._deliveries()) + 1
        marker_path = posixpath.join(self._folder, _WITHDRAWALS_MARKER)
        if has_withdrawals and not filesystem.exists(self.spark, marker_path):
            filesystem.create_small_file(self.spark, marker_path, "")
        with filesystem.drafting(
            self.spark, posixpath.join(self._folder, f"{delivery_number:09d}")
        ) as staging_dir:
            run_concurrently(
                self.spark,
                lambda: append_json_lines(works_df, staging_dir.path, records_per_file),
                lambda: ledger_df.withColumn(
                    "delivery", lit(delivery_number)
                ).write.parquet(posixpath.join(staging_dir.path, _LEDGER_PATH)),
            )

    def read(self) -> DataFrame:
        """Return the accepted works, each with its ``run_id`` and its ``position`` in the run."""
        works_df = create_literal_dataframe(self.spark, [], INGESTED_WORK_SCHEMA)
        if self.exist():
            works_df = self.spark.read.schema(INGESTED_WORK_SCHEMA).json(
                self._folder, recursiveFileLookup=True
            )
        page_counts_df = self.ledger().select(*PAGE_KEY, "taken_before", "takes")
        accepted_df = works_df.join(page_counts_df, PAGE_KEY).filter(
            col("slot") <= col("takes")
        )
        numbered_df = accepted_df.withColumn(
            "position", col("taken_before") + col("slot")
        )
        return numbered_df.drop("page_no", "slot", "taken_before", "takes")

    def read_landing(self) -> DataFrame:
        """Return all records under ``landing``, from any source, excluding withdrawn works."""
        if not filesystem.exists(
            self.spark, posixpath.join(self._folder, _WITHDRAWALS_MARKER)
        ):
            return read_json_tree(self.spark, self.landing, WORK_SCHEMA)
        withdrawn_slot = explode(sequence(col("takes") + 1, "landed")).alias("slot")
        withdrawn_df = (
            self.ledger().filter("landed > takes").select(*PAGE_KEY, withdrawn_slot)
        )
        records_df = read_json_tree(self.spark, self.landing, INGESTED_WORK_SCHEMA)
        return records_df.join(withdrawn_df, withdrawn_df.columns, "anti").drop(
            *withdrawn_df.columns
        )

    @property
    def _folder(self) -> str:
        return posixpath.join(self.landing, "ingested")

    def _deliveries(self) -> list[str]:
        return [
            posixpath.join(self._folder, name)
            for name in filesystem.list_visible_names(self.spark, self._folder)
        ]
