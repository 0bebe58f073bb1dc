"""Audit log with one record per cleaning run, whether it succeeded or failed."""

import posixpath
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.runtime import filesystem
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.schemas import RUN_LOG_SCHEMA


class RunRecord(NamedTuple):
    """A run log entry. Record counts are null for a failed run."""

    job_id: str
    run_timestamp: str
    source_file: str
    records_processed: int | None
    records_cleaned: int | None
    processing_duration_seconds: str
    status: str


class RunLog:
    """An append-only Parquet table. Each append writes to its own subdirectory, so jobs can log concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return filesystem.has_data_files(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_literal_dataframe(self.spark, [], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, df: DataFrame) -> None:
        """Append records, such as those migrated from an older log."""
        df.select(*RunRecord._fields).write.parquet(
            posixpath.join(self.path, filesystem.unique_name())
        )

    def compact(self, target_path: str) -> "RunLog":
        """Compact all records into a new log of a few large files for later runs to use. This log is not modified."""
        compacted_log = RunLog(self.spark, target_path)
        if not self.exists():
            raise FileNotFoundError(f"There is no run log in {self.path}.")
        source_prefix, target_prefix = (
            posixpath.join(filesystem.qualify_path(self.spark, path), "")
            for path in (self.path, target_path)
        )
        if compacted_log.exists() or target_prefix.startswith(source_prefix):
            raise FileExistsError(f"{target_path} already belongs to a run log.")
        compacted_log.append(self.read().hint("rebalance"))
        return compacted_log

    def record(
        self,
        job_id: str,
        source_file: str,
        status: str,
        duration_seconds: float,
        records_processed: int | None = None,
        records_cleaned: int | None = None,
    ) -> RunRecord:
        """Append and return a run record, using the current UTC time as the run's end time."""
        ended_at = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        record = RunRecord(
            job_id,
            ended_at,
            source_file,
            records_processed,
            records_cleaned,
            f"{duration_seconds:.2f}",
            status,
        )
        self.append(create_literal_dataframe(self.spark, [record], RUN_LOG_SCHEMA))
        return record
