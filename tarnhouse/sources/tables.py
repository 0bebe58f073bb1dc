"""Snappy-compressed Parquet tables that any tool can read by path and that never expose partial writes.

Overwriting a directory in place deletes the old data before the new data exists, so a failed job loses
the table and a job cannot read the table it writes. Instead, new data is written to a hidden staging directory
next to the table and renamed into place once complete. Each table supports one writer at a time.
"""

import json
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.runtime import filesystem
from tarnhouse.runtime.filesystem import TemporaryFolder

_METADATA_FILE = "_table.json"

# Directories written by this application and their size in bytes at commit time, keyed by write ID.
_WRITTEN: dict[str, tuple[TemporaryFolder, int]] = {}

# Staging directories of each table's failed writes. In-flight tasks may have recreated them after cleanup.
_ABANDONED_FOLDERS: dict[str, list[TemporaryFolder]] = {}


class Table:
    """A table that is fully overwritten on each write, optionally partitioned by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        parent, name = posixpath.split(filesystem.qualify_path(spark, path))
        self._aside = posixpath.join(parent, f"_{name}.copies")

    def exists(self) -> bool:
        return filesystem.exists(self.spark, posixpath.join(self.path, _METADATA_FILE))

    def schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"])

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame is valid until the table is replaced."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def replace(self, rows: DataFrame, audit: Callable[[], None] | None = None) -> None:
        """Overwrite the table with ``rows``. If the write or the subsequent ``audit`` fails, the table is unchanged.

        A failed write is cleaned up. Replaced data is deleted if this application wrote it and it is unmodified.
        Otherwise it is archived; see :meth:`superseded`. Raises ``FileExistsError`` if the path holds non-table data.
        """
        if not self.exists() and filesystem.has_data_files(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files but no table, so it is left alone."
            )
        write_id = filesystem.unique_name()
        staging_dir = TemporaryFolder(self.spark, self._aside, "unfinished")
        try:
            rows.write.parquet(staging_dir.path, "append", self.partition_by, "snappy")
            if audit:
                audit()
            metadata_json = json.dumps(
                {"write": write_id, "schema": rows.schema.jsonValue()}
            )
            filesystem.create_small_file(
                self.spark,
                posixpath.join(staging_dir.path, _METADATA_FILE),
                metadata_json,
            )
        except BaseException:
            staging_dir.remove()
            _ABANDONED_FOLDERS.setdefault(self._aside, []).append(staging_dir)
            raise
        self._swap_in(staging_dir)
        for abandoned_dir in _ABANDONED_FOLDERS.pop(self._aside, []):
            abandoned_dir.remove()
        _WRITTEN[write_id] = staging_dir, filesystem.size_in_bytes(
            self.spark, self.path
        )

    def superseded(self) -> list[str]:
        """Return the directories of archived table versions, for a retention policy to delete."""
        return [
            posixpath.join(self._aside, name)
            for name in filesystem.list_visible_names(self.spark, self._aside)
        ]

    def _swap_in(self, staging_dir: TemporaryFolder) -> None:
        previous_dir, recorded_size = _WRITTEN.pop(
            self._description()["write"] if self.exists() else "", (None, None)
        )
        can_delete_previous = (
            previous_dir is not None
            and previous_dir.path == self.path
            and recorded_size == filesystem.size_in_bytes(self.spark, self.path)
        )
        archive_path = posixpath.join(
            self._aside, f"replaced-{filesystem.unique_name()}"
        )
        if can_delete_previous:
            previous_dir.keep_as(archive_path)
        elif filesystem.exists(self.spark, self.path):
            filesystem.move(self.spark, self.path, archive_path)
        staging_dir.keep_as(self.path)
        if can_delete_previous:
            previous_dir.remove()

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return json.loads(
            filesystem.read_small_file(
                self.spark, posixpath.join(self.path, _METADATA_FILE)
            )
        )
