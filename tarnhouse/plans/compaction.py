"""Small-file compaction for the feed, partitioned by delivery date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    octet_length,
    pmod,
    regexp_extract,
    spark_partition_id,
    trim,
    xxhash64,
    zeroifnull,
)

from tarnhouse.functions.dates import parse_partition_date, parse_date
from tarnhouse.operators.relational import join_null_safe
from tarnhouse.runtime.scratch import materialize_with_metrics

BYTES_PER_FILE = 256 * 2**20

_FILES_PER_TASK = 4

_DATE_COLUMN = "delivery_date"


def compact_landed_files(
    lines: DataFrame, target_path: str, bytes_per_file: int = BYTES_PER_FILE
) -> DataFrame:
    """Compact landed lines into date partitions under the new directory ``target_path`` and return daily stats.

    ``lines`` must have ``file_path`` and ``line_text``. Only blank lines are dropped. Each day's file count is
    derived from its size, and its lines are salted across those files, so a skewed day or one huge input file
    is written by many tasks. Line counts, byte counts and ``files_after`` are read back from the output.
    """
    spark = lines.sparkSession
    dated = lines.filter(trim("line_text") != "").withColumn(
        _DATE_COLUMN, parse_partition_date(col("file_path"))
    )
    file_counts = dated.groupBy(_DATE_COLUMN).agg(
        count_distinct("file_path").alias("files_before"),
        ceil(F.sum(octet_length("line_text")) / bytes_per_file).alias("files"),
    )
    file_counts, metrics = materialize_with_metrics(
        file_counts, "delivery-days", files=zeroifnull(F.sum("files"))
    )

    # Include the input partition ID in the salt so that duplicate lines are also spread across files.
    salted = dated.withColumn("lot", xxhash64(spark_partition_id(), *lines.columns))
    bucketed = join_null_safe(salted, file_counts, [_DATE_COLUMN]).select(
        _DATE_COLUMN, "line_text", pmod("lot", "files").alias("file_no")
    )
    num_tasks = max(
        metrics["files"] // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    bucketed.repartition(num_tasks, _DATE_COLUMN, "file_no").drop(
        "file_no"
    ).write.partitionBy(_DATE_COLUMN).text(target_path)
    return join_null_safe(
        file_counts.drop("files"),
        _daily_output_stats(spark, target_path),
        [_DATE_COLUMN],
    )


def _daily_output_stats(spark: SparkSession, target_path: str) -> DataFrame:
    lines = spark.read.text(target_path, lineSep="\n", recursiveFileLookup=True)
    file_stats = lines.groupBy("_metadata.file_path").agg(
        count("*").alias("lines"), F.sum(octet_length("value")).alias("bytes")
    )
    delivery_date = parse_date(
        regexp_extract("file_path", f"/{_DATE_COLUMN}=([^/]+)/[^/]+$", 1)
    )
    return file_stats.groupBy(delivery_date.alias(_DATE_COLUMN)).agg(
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("byte_count"),
        count("*").alias("files_after"),
    )
