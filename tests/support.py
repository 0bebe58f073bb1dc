"""Test helpers for comparing results and inspecting query plans."""

import inspect
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, wraps
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tarnhouse.runtime.session import run_concurrently

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def on_all_tables(test: Callable[..., None]) -> Callable[..., None]:
    """Run a test that takes ``spark`` and ``data_dir`` concurrently on the sample, edge-case and empty datasets.

    Small jobs would otherwise leave most cores idle. Each run has its own session, but they all share the catalog.
    """

    def run_on_dataset(spark: SparkSession, data_dir: str, **kwargs) -> None:
        try:
            test(spark.newSession(), data_dir, **kwargs)
        except Exception as error:
            error.add_note(f"On the tables in {data_dir}")
            raise

    @wraps(test)
    def wrapper(spark: SparkSession, data_dirs: list[str], **kwargs) -> None:
        run_concurrently(
            spark,
            *(
                partial(run_on_dataset, spark, data_dir, **kwargs)
                for data_dir in data_dirs
            ),
        )

    spark_param, data_dir_param, *other_params = inspect.signature(
        test
    ).parameters.values()
    wrapper.__signature__ = inspect.Signature(
        [spark_param, data_dir_param.replace(name="data_dirs"), *other_params]
    )
    return wrapper


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} is not {expected_dtypes}"
    assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def compute_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def disk_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the jobs run in a ``with`` block. The yielded counter is populated on exit.

    Reports ``shuffled_rows``, ``bytes`` (shuffled or written), ``rows_read`` (scanned) and ``task_memory`` (peak
    execution memory for sorts, joins and aggregations, summed over tasks). Streaming micro-batches are not included.
    """
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Skipped stages may already have been evicted from Spark's status store.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()
            metrics["task_memory"] += stage.peakExecutionMemory()
            metrics["rows_read"] += stage.inputRecords()


def extract_readme_example(heading: str) -> str:
    """Return the first Python code block under the given README heading."""
    section = (
        Path(__file__)
        .parents[1]
        .joinpath("README.md")
        .read_text(encoding="utf-8")
        .split(f"## {heading}\n")[1]
    )
    return section.split("```python\n")[1].split("```")[0]
