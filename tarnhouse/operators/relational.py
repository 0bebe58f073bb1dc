"""Generic relational operators. The ranking operators reduce rows map-side before any shuffle."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    spark_partition_id,
    struct,
)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(
        reduce(operator.and_, (col(column).isNotNull() for column in columns))
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column whose expression must be evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same text
    twice. Spark cannot push such a filter through a generator, so exploding a one-element array prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_labelled(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each one's key in the mapping."""
    return union_batches(
        *(
            df.select(lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_key_names = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def ascending_order(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tie_breakers`` ascending, all with nulls last."""
    return [desc_nulls_last(measure), *ascending_order(*tie_breakers)]


def sort_descending(df: DataFrame, measure: str) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by the remaining columns from left to right."""
    return df.orderBy(
        *descending_order(
            measure, *(column for column in df.columns if column != measure)
        )
    )


def top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of :func:`sort_descending`. Each task keeps only its local top ``k``."""
    return sort_descending(df, measure).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Each task shuffles at most ``k`` rows per group, regardless of group size. Spark's window group limit
    optimization handles this for small ``k``; for larger values, rows are first ranked within each input partition.
    """

    def rank_and_limit(df: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return df.withColumn("place", row_number).filter(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("place", spark_partition_id()), *keys, "place"
        )
    return rank_and_limit(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``order_by`` columns.

    The aggregation is partially computed map-side, so a hot key shuffles only one row per task.
    Columns named in ``aggregates`` take their values from those expressions instead of from the latest row.
    """
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, *aggregates, "latest.*").select(*df.columns)
