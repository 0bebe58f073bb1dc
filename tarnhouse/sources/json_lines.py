"""Read and write directory trees of JSON Lines files, the landing format of the works feed."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from tarnhouse.functions.json_text import ENCODING_OPTIONS, parse_json_object, is_blank
from tarnhouse.operators.relational import with_column_once
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.scratch import materialize
from tarnhouse.sources.file_streams import BYTES_PER_BATCH, create_file_stream_reader

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively into one row per line, with ``file_path`` (relative to ``folder``) and ``line_text``."""
    # Spark reports file paths as URIs, where "+" is literal. Escape it so it is not decoded as a space.
    decoded_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    root_pattern = re.sub(
        "/+", "/+", re.escape(filesystem.qualify_path(spark, folder) + "/")
    )
    lines_df = spark.read.options(**_RECURSIVE_READ_OPTIONS).text(folder)
    return lines_df.select(
        regexp_replace(decoded_path, f"^{root_pattern}", "").alias("file_path"),
        col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    Large files are read in splits. Lines are numbered within their split and offset by the line count
    of the preceding splits, so no task has to process a whole file.
    """
    split_key = ["file_path", "split_start"]
    lines_df = read_lines(spark, folder).select(
        "*",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
    )
    lines_df = materialize(lines_df, "lines")
    splits_df = lines_df.groupBy(*split_key).agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("lines")
    offsets_df = splits_df.select(
        *split_key, (lines_before + 1 - col("first_serial")).alias("shift")
    )
    line_no = col("serial") + col("shift")
    return lines_df.join(offsets_df, split_key).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def decode_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank ``line_text`` as JSON using ``schema``. A malformed line produces a row of nulls."""
    line_text = col("line_text")
    return with_column_once(
        lines_df.filter(~is_blank(line_text)),
        "record",
        parse_json_object(line_text, schema),
    ).select("record.*")


def read_json_tree(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines files recursively. If ``schema`` is omitted, it is inferred in an extra pass."""
    if schema is None:
        return spark.read.options(**_RECURSIVE_READ_OPTIONS).json(folder)
    return decode_lines(read_lines(spark, folder), schema)


def stream_json_tree(
    spark: SparkSession,
    folder: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read JSON Lines files recursively as a stream that processes each file once."""
    lines_df = (
        create_file_stream_reader(spark, bytes_per_batch)
        .options(**_RECURSIVE_READ_OPTIONS)
        .text(folder)
    )
    return decode_lines(lines_df.withColumnRenamed("value", "line_text"), schema)


def append_json_lines(
    df: DataFrame,
    folder: str,
    records_per_file: int | None = None,
    partition_by: str | None = None,
) -> None:
    """Append records to ``folder`` as UTF-8 JSON Lines, keeping null fields. Existing files are not modified."""
    writer = df.write.options(
        **ENCODING_OPTIONS, maxRecordsPerFile=records_per_file or 0
    )
    writer.save(folder, format="json", mode="append", partitionBy=partition_by)
