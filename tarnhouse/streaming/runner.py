"""Helpers for starting streaming queries with the settings shared by all jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnhouse.runtime import filesystem
from tarnhouse.runtime.session import is_local, session_settings

# Keep state that grows with the feed on disk rather than on the heap, and checkpoint only its changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def append_to_files(
    rows: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None,
    file_format: str = "parquet",
    partition_by: tuple[str, ...] = (),
    **options: str | int,
) -> StreamingQuery:
    """Append a stream to a file sink. Spark's metadata log hides uncommitted files from interrupted batches."""
    writer = rows.writeStream.format(file_format).options(path=target, **options)
    return _start_query(
        rows,
        writer.partitionBy(*partition_by) if partition_by else writer,
        checkpoint,
        every,
    )


def for_each_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, since interrupted batches are replayed."""
    return for_each_numbered_batch(
        rows, lambda batch_df, _: handler(batch_df), checkpoint, every, mode
    )


def for_each_numbered_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. An interrupted batch is replayed with the same ID."""
    return _start_query(
        rows, rows.writeStream.outputMode(mode).foreachBatch(handler), checkpoint, every
    )


def get_total_input_rows(
    spark: SparkSession, query: StreamingQuery, folder: str
) -> int | None:
    """Return the number of rows read from ``folder`` since the query's first batch, or None if unknown.

    Progress reports cover only this run's recent batches, and show no rows for a replayed, already committed batch.
    The query must not shuffle, because task retries double-count rows upstream of a shuffle.
    """
    reports = query.recentProgress
    if not reports or reports[0].batchId > 0 or not reports[0].numInputRows:
        return None
    description = f"FileStreamSource[{filesystem.qualify_path(spark, folder)}]"
    counts = [
        source.numInputRows
        for report in reports
        for source in report.sources
        if source.description == description
    ]
    return sum(counts) if counts else None


def _start_query(
    rows: DataFrame, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    spark = rows.sparkSession
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or str(_choose_shuffle_partitions(spark)),
        # No-data micro-batches fire timers, but would prevent an availableNow query from terminating.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(bool(every)),
    }
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def _choose_shuffle_partitions(spark: SparkSession) -> int:
    """Use one shuffle partition per core.

    The checkpoint fixes the count permanently and a cluster may scale up, so on a cluster Spark's default
    is the minimum.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
    )
