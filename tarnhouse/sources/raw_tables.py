"""Readers for the raw zone's Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.runtime import filesystem
from tarnhouse.schemas import RAW_TABLE_SCHEMAS
from tarnhouse.sources.file_streams import BYTES_PER_BATCH, create_file_stream_reader


def raw_table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        raw_table_path(data_dir, name)
    )


def stream_raw_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a stream that processes each file once."""
    path = raw_table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The streaming file source requires a directory or a glob, so match a single file with a glob.
        path = raw_table_path(data_dir, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(RAW_TABLE_SCHEMAS[name])
        .parquet(path)
    )
