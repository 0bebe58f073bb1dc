"""Scratch storage for intermediate results, in a shared directory that survives executor loss."""

import atexit
import posixpath
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tarnhouse.runtime.filesystem import TemporaryFolder, unique_name
from tarnhouse.runtime.session import is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tarnhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return posixpath.join(
        get_scratch_root(spark), "tarnhouse", f"{label}-{unique_name()}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the scratch directory and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the data only if it really is small, and shuffles otherwise.
    The files are kept until :func:`release` is called or the application exits.
    """
    return materialize_batches([rows], label)


def materialize_batches(batches: Sequence[DataFrame], label: str) -> DataFrame:
    """Like :func:`materialize`, but for the union of ``batches``, which are computed sequentially.

    With :func:`short_lived_shuffles`, only one batch's shuffle files are on disk at a time.
    """
    spark = batches[0].sparkSession
    temp_dir = TemporaryFolder(
        spark, posixpath.join(get_scratch_root(spark), "tarnhouse"), label
    )
    for batch_df in batches:
        batch_df.write.parquet(temp_dir.path, mode="append")
    materialized_df = spark.read.schema(batches[0].schema).parquet(temp_dir.path)
    _MATERIALIZED_FOLDERS[materialized_df] = temp_dir
    return materialized_df


def split_by_key_hash(rows: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into ``num_batches`` roughly even batches (at least one) by hashing ``key``.

    Rows with the same key go to the same batch. Each batch rescans the input, so it should be cheap to scan.
    """
    if num_batches <= 1:
        return [rows]
    return [
        rows.filter(pmod(xxhash64(key), lit(num_batches)) == index)
        for index in range(num_batches)
    ]


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _MATERIALIZED_FOLDERS.pop(df, None):
            temp_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within a ``with`` block, have Spark clean up each query's shuffle files as soon as it finishes.

    Use this for a sequence of steps that each materialize their result. Otherwise, shuffle files from
    all steps accumulate until the next garbage collection.
    """
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
