"""Versioned tables that support incremental updates without a full rewrite.

Each write goes to a new subdirectory, then a numbered manifest under ``_versions`` lists the subdirectories
that make up the table. A subdirectory written by this application is deleted once neither the current
nor the previous version references it. Each table supports one writer at a time.
"""

import json
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.runtime import filesystem
from tarnhouse.runtime.filesystem import TemporaryFolder
from tarnhouse.runtime.session import session_settings

_WRITTEN: dict[str, TemporaryFolder] = {}


@dataclass(frozen=True)
class _Version:
    folders: list[str]
    schema: StructType


class VersionedTable(ABC):
    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._number_seen = 0

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. The next write does not affect the returned DataFrame."""

    def exists(self) -> bool:
        return self._latest_number() > 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. If the write fails, the table is unchanged."""
        self._publish(df, on_top_of=[])

    def location(self) -> str:
        """Compact any pending updates and return a plain Parquet directory that external tools can read."""
        if len(self._current().folders) > 1:
            self.replace(self.read())
        return self._current().folders[0]

    def _publish(self, df: DataFrame, on_top_of: Sequence[str]) -> None:
        version_number = self._latest_number() + 1
        folder = posixpath.join(
            self.path, f"data-{version_number:09d}-{filesystem.unique_name()}"
        )
        with filesystem.drafting(self.spark, folder) as staging_dir:
            df.write.parquet(staging_dir.path, "append", self.partition_by, "snappy")
        _WRITTEN[folder] = staging_dir
        manifest = {
            "folders": list(map(posixpath.basename, [*on_top_of, folder])),
            "schema": df.schema.jsonValue(),
        }
        filesystem.create_small_file(
            self.spark, self._version_file(version_number), json.dumps(manifest)
        )
        if version_number > 2:
            unreferenced_folders = set(self._version(version_number - 2).folders) - set(
                self._version(version_number - 1).folders
            )
            for path in unreferenced_folders & _WRITTEN.keys():
                _WRITTEN.pop(path).remove()

    def _current(self) -> _Version:
        if not (version_number := self._latest_number()):
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self._version(version_number)

    def _version(self, version_number: int) -> _Version:
        manifest = json.loads(
            filesystem.read_small_file(self.spark, self._version_file(version_number))
        )
        folders = [posixpath.join(self.path, name) for name in manifest["folders"]]
        return _Version(folders, StructType.fromJson(manifest["schema"]))

    def _latest_number(self) -> int:
        # A stream writes one version per micro-batch, so list the manifests once and then only probe for newer ones.
        if not self._number_seen:
            manifest_names = filesystem.list_visible_names(
                self.spark, posixpath.join(self.path, "_versions")
            )
            self._number_seen = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        while filesystem.exists(self.spark, self._version_file(self._number_seen + 1)):
            self._number_seen += 1
        return self._number_seen

    def _version_file(self, version_number: int) -> str:
        return posixpath.join(self.path, "_versions", f"{version_number:09d}.json")


class PartitionedTable(VersionedTable):
    """A table partitioned by ``partition_by`` that supports overwriting individual partitions.

    Each task writes a file for every partition it has rows for. It keeps those files open concurrently, so it
    only needs to sort once it reaches ``MAX_OPEN_FILES`` partitions. If each task has few rows per partition,
    repartition by the partition column first to avoid small files.
    """

    MAX_OPEN_FILES = 64
    # Each open file buffers one Parquet page, so use less than the 1 MB default.
    PAGE_BYTES = 128 * 2**10

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without modifying the files of other partitions."""
        self._publish(df, on_top_of=sorted(self._live_partitions(self._current())))

    def read(self) -> DataFrame:
        version = self._current()
        if len(version.folders) == 1:
            return self.spark.read.schema(version.schema).parquet(*version.folders)
        dfs = [
            self.spark.read.schema(version.schema)
            .option("basePath", folder)
            .parquet(*partition_paths)
            for folder, partition_paths in self._live_partitions(version).items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _publish(self, df: DataFrame, on_top_of: Sequence[str]) -> None:
        settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(self.MAX_OPEN_FILES),
            "parquet.page.size": str(self.PAGE_BYTES),
        }
        with session_settings(df.sparkSession, settings):
            super()._publish(df, on_top_of)

    def _live_partitions(self, version: _Version) -> dict[str, list[str]]:
        """Return the partition paths that no later write has replaced, grouped by data directory."""
        latest_folder_by_partition = {
            name: folder
            for folder in version.folders
            for name in filesystem.list_visible_names(self.spark, folder)
        }
        partitions_by_folder = {}
        for name, folder in latest_folder_by_partition.items():
            partitions_by_folder.setdefault(folder, []).append(
                posixpath.join(folder, name)
            )
        return partitions_by_folder


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes the batch instead of the whole table.

    ``combine`` reduces rows to one per key. It must be commutative, idempotent and associative,
    which makes it safe to replay a batch.
    Reads merge the pending batches with the base data until those batches are compacted.
    """

    MAX_PENDING_SHARE = 0.25
    MAX_PENDING_BATCHES = 16

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._combine = combine

    def read(self) -> DataFrame:
        version = self._current()
        df = self.spark.read.schema(version.schema).parquet(*version.folders)
        return self._combine(df) if len(version.folders) > 1 else df

    def upsert(self, batch_df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        folders = self._current().folders if self.exists() else []
        retained_folders = self._folders_to_keep(folders)
        if folders_to_compact := folders[len(retained_folders) :]:
            batch_df = batch_df.unionByName(
                self.spark.read.schema(batch_df.schema).parquet(*folders_to_compact)
            )
        self._publish(self._combine(batch_df), on_top_of=retained_folders)

    def _folders_to_keep(self, folders: list[str]) -> list[str]:
        """Return the directories to leave uncompacted, deferring a full rewrite until the pending size justifies it."""
        sizes = [filesystem.size_in_bytes(self.spark, folder) for folder in folders]
        if sum(sizes[1:]) > self.MAX_PENDING_SHARE * sum(sizes[:1]):
            return []
        return folders[:1] if len(folders) > self.MAX_PENDING_BATCHES else folders
