"""Land the live feed in files rolled at five minutes or 5 MB, whichever comes first, regardless of micro-batch size.

Records in each five-minute ``ingest_ts`` window are sorted and split into files by cumulative byte size,
so file boundaries depend only on the records, not on input partitioning. Only the incomplete file at the
end of a window is buffered in the checkpoint directory and carried over to the next micro-batch.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    current_timestamp,
    floor,
    inline,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_date,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.dates import epoch_seconds
from tarnhouse.functions.json_text import encode_object
from tarnhouse.operators.relational import union_batches
from tarnhouse.operators.skew import with_group_aggregates
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics, release
from tarnhouse.streaming.runner import for_each_numbered_batch

BUFFER_SECONDS = 300
BUFFER_BYTES = 5_000_000

# A window with more than this many files' worth of records is sharded across multiple tasks.
FILES_PER_SHARD = 32

_ORDER = ("held_since", "ingest_ts", "record_id")


def land_works_buffered(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    max_seconds: int = BUFFER_SECONDS,
    max_bytes: int = BUFFER_BYTES,
) -> StreamingQuery:
    """Land the feed, partitioned by ``ingest_date`` and each file's close reason, ``closed_by``.

    A full file is closed by ``size`` and may exceed the limit by up to one record. With ``every``, other files
    are closed by ``time`` after ``max_seconds``, even if the feed is idle. Without it, nothing is carried over:
    a file is closed by ``time`` if the feed has advanced past its window, and otherwise by ``end`` of input.
    """
    spark = feed.sparkSession
    filesystem.make_folder(spark, target)
    lines = feed.select(
        "record_id", "ingest_ts", encode_object(*feed.columns).alias("line")
    )
    # One empty heartbeat row per trigger forces a micro-batch and supplies its timestamp, which is stable on replay.
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    timestamped = union_batches(lines, heartbeats.select()).withColumn(
        "held_since", unix_millis(current_timestamp())
    )
    buffer = _Buffer(
        target,
        posixpath.join(checkpoint, "held"),
        max_seconds,
        max_bytes,
        may_wait=bool(every),
    )
    return for_each_numbered_batch(timestamped, buffer.take, checkpoint, every)


def describe_buffered_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the close reason, size and time range of each file written by :func:`land_works_buffered`."""
    records = spark.read.json(
        target,
        "record_id BIGINT, ingest_ts TIMESTAMP_NTZ, ingest_date DATE, closed_by STRING",
    )
    with_metadata = records.select(
        "*", "_metadata.file_path", col("_metadata.file_size").alias("byte_count")
    )
    file_stats = with_metadata.groupBy(
        "file_path", "ingest_date", "closed_by", "byte_count"
    ).agg(
        count("*").alias("records"),
        min_by("record_id", struct("ingest_ts", "record_id")).alias("first_record_id"),
        F.min("ingest_ts").alias("opened_at"),
        F.max("ingest_ts").alias("newest_ts"),
    )
    return file_stats.drop("file_path")


class _Buffer:
    """Idempotent sink: a batch's output and pending records are each committed by one rename, skipped on replay."""

    def __init__(
        self,
        target: str,
        pending_dir: str,
        max_seconds: int,
        max_bytes: int,
        may_wait: bool,
    ):
        self._target, self._held = target, pending_dir
        self._max_seconds = max_seconds
        self._max_bytes = max_bytes
        self._may_wait = may_wait
        self._written: list[filesystem.TemporaryFolder] = []

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_dir = f"batch={batch_id:012d}"
        previous_dirs = [
            name
            for name in filesystem.list_visible_names(spark, self._held)
            if name < batch_dir
        ]
        if previous_dirs:
            batch_df = batch_df.union(
                spark.read.schema(batch_df.schema).parquet(
                    posixpath.join(self._held, previous_dirs[-1])
                )
            )
        records, metrics = materialize_with_metrics(
            batch_df.withColumn(
                "window", floor(epoch_seconds(col("ingest_ts")) / self._max_seconds)
            ),
            "buffer",
            lines=count("line"),
            now=F.max("held_since"),
            newest=F.max("window"),
        )
        if metrics["lines"]:
            files = self._cut(records.filter(col("line").isNotNull()))
            files = materialize(
                files.withColumn(
                    "closed_by", self._reason(metrics["now"], metrics["newest"])
                ),
                "buffer",
            )
            self._write_closed(files, posixpath.join(self._target, batch_dir))
            self._hold_back(files, posixpath.join(self._held, batch_dir))
            release(files)
        release(records)

    def _cut(self, records: DataFrame) -> DataFrame:
        """Group records into one row per output file, with its sorted ``records`` and an ``is_full`` flag."""
        line_bytes = octet_length("line") + 1
        with_window_bytes = with_group_aggregates(
            records, ["window"], window_bytes=F.sum(line_bytes)
        )
        shard = pmod(
            xxhash64("record_id"),
            ceil(col("window_bytes") / (FILES_PER_SHARD * self._max_bytes)),
        )
        running_window = (
            Window.partitionBy("window", "shard")
            .orderBy(*_ORDER)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = with_window_bytes.withColumn("shard", shard).withColumn(
            "end", F.sum(line_bytes).over(running_window)
        )
        with_offsets = with_offsets.withColumn(
            "file", floor((col("end") - line_bytes) / self._max_bytes)
        )
        return with_offsets.groupBy("window", "shard", "file").agg(
            sort_array(collect_list(struct(*_ORDER, "line"))).alias("records"),
            (F.max("end") >= (col("file") + 1) * self._max_bytes).alias("is_full"),
        )

    def _reason(self, now_millis: int, latest_window: int) -> Column:
        """Return a file's close reason, or null if it stays open."""
        by_size = when(col("is_full"), "size")
        if self._may_wait:
            return by_size.when(
                col("records.held_since")[0] + 1000 * self._max_seconds <= now_millis,
                "time",
            )
        return by_size.when(col("window") < latest_window, "time").otherwise("end")

    def _write_closed(self, files: DataFrame, folder: str) -> None:
        closed_files = files.filter(col("closed_by").isNotNull())
        if (
            not filesystem.exists(files.sparkSession, folder)
            and not closed_files.isEmpty()
        ):
            ingest_date = to_date(col("records.ingest_ts")[0]).alias("ingest_date")
            # Each row holds the full contents of one output file.
            writer = closed_files.select(
                ingest_date, "closed_by", array_join("records.line", "\n")
            ).write.mode("append")
            with filesystem.drafting(files.sparkSession, folder) as staging:
                writer.partitionBy("ingest_date", "closed_by").option(
                    "maxRecordsPerFile", 1
                ).text(staging.path)

    def _hold_back(self, files: DataFrame, folder: str) -> None:
        if not filesystem.exists(files.sparkSession, folder):
            with filesystem.drafting(files.sparkSession, folder) as staging:
                files.filter(col("closed_by").isNull()).select(
                    inline("records")
                ).write.parquet(staging.path, "append")
            self._written.append(staging)
        # Retain the previous batch's pending records, which are needed to replay this batch.
        while len(self._written) > 2:
            self._written.pop(0).remove()
