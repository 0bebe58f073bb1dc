"""Directory layout of a data lake, relative to its root.

raw/         Append-only source data.
  crossings/     uploaded CSV files
  works/         JSON Lines written by ingest runs
  feed/          JSON Lines written by the stream that reads the raw table ``works_raw``
  *.parquet      raw tables (see ``schemas.RAW_TABLE_SCHEMAS``); these may also be stored elsewhere
processed/   Staging: compacted files, quarantine and sketches.
cleaned/     Typed tables served by the warehouse.
results/     Exports, one directory each.
run_log/     The audit log.
streams/     Checkpoints and state for streaming jobs.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.relational import union_batches
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.scratch import new_scratch_path
from tarnhouse.schemas import WORK_SCHEMA
from tarnhouse.sources.catalog import DATABASE, Warehouse
from tarnhouse.sources.csv_uploads import read_crossing_uploads
from tarnhouse.sources.ingested import IngestedWorks
from tarnhouse.sources.json_lines import read_json_tree
from tarnhouse.sources.raw_tables import raw_table_path, read_raw_table
from tarnhouse.sources.run_log import RunLog
from tarnhouse.sources.tables import Table

CROSSINGS_TABLE = "border_crossing"
WORKS_TABLE = "works"

# Maps each cleaned table to the date column used to partition and filter it by year.
CLEANED_TABLES = {CROSSINGS_TABLE: "date", WORKS_TABLE: "publication_date"}


@dataclass(frozen=True)
class LazySource:
    """A raw source that is read only once a job starts, so missing input is reported as a failure of that job."""

    path: str
    read: Callable[[], DataFrame]


class Lake:
    """Paths and tables of one data lake. ``raw_tables`` is the raw table directory and defaults to ``raw/``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_tables: str | None = None,
        database: str = DATABASE,
    ):
        self.spark = spark
        self.root = root
        self.raw_tables = raw_tables or self.path("raw")
        self.database = database
        self.uploads = self.path("raw", "crossings")
        self.landed_works = self.path("raw", "works")
        self.landed_feed = self.path("raw", "feed")
        self.streamed_works = self.path("cleaned", "appended_works")
        self.run_log = RunLog(spark, self.path("run_log"))

    @classmethod
    def over(
        cls, spark: SparkSession, raw_tables: str, root: str | None = None
    ) -> "Lake":
        """Create a lake over existing raw tables. ``root`` defaults to a new path in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "lake"), raw_tables)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return posixpath.join(self.root, *parts)

    def cleaned(self, name: str) -> Table:
        """Return a handle to a table in the cleaned zone. The table may not exist yet."""
        return Table(self.spark, self.path("cleaned", name))

    def staged(self, name: str) -> Table:
        """Return a handle to a table in the staging zone. The table may not exist yet."""
        return Table(self.spark, self.path("processed", name))

    def warehouse(self) -> Warehouse:
        """Return the catalog database that serves the cleaned tables."""
        return Warehouse(self.spark, self.path("warehouse"), self.database)

    def refresh_listing(self, name: str) -> None:
        """Refresh a cleaned table's file listing after an overwrite, if it is registered in the catalog."""
        if self.spark.catalog.databaseExists(self.database) and (
            warehouse := self.warehouse()
        ).has_table(name):
            warehouse.refresh(name)

    def has_raw_table(self, name: str) -> bool:
        return filesystem.exists(self.spark, raw_table_path(self.raw_tables, name))

    def raw_table(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.raw_tables, name)

    def raw_crossings(self) -> LazySource:
        """Return a source that unions the raw crossings table and the uploaded files."""
        return self._source(
            "crossings_raw",
            {self.uploads: partial(read_crossing_uploads, self.spark, self.uploads)},
        )

    def raw_works(self) -> LazySource:
        """Return a source that unions the landed files and the raw works table.

        The raw table is skipped once the stream has landed data from it, to avoid double counting.
        """
        path_readers = {
            self.landed_works: IngestedWorks(
                self.spark, self.landed_works
            ).read_landing,
            self.landed_feed: partial(
                read_json_tree, self.spark, self.landed_feed, WORK_SCHEMA
            ),
        }
        return self._source("works_raw", path_readers, unless=self.landed_feed)

    def _source(
        self,
        table: str,
        path_readers: dict[str, Callable[[], DataFrame]],
        unless: str | None = None,
    ) -> LazySource:
        table_path = raw_table_path(self.raw_tables, table)
        readers = {
            path: read
            for path, read in path_readers.items()
            if filesystem.has_data_files(self.spark, path)
        }
        if self.has_raw_table(table) and unless not in readers:
            readers[table_path] = partial(self.raw_table, table)

        def read() -> DataFrame:
            if not readers:
                raise FileNotFoundError(
                    f"There is no raw data in {' or '.join([table_path, *path_readers])}."
                )
            return union_batches(*(reader() for reader in readers.values()))

        return LazySource(",".join(readers) or table_path, read)
