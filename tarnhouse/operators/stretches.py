"""Gaps and islands: number the runs of consecutive equal values in each key's history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, max_by, min_by, struct

from tarnhouse.operators.skew import assign_range_blocks


def number_islands(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the island number as ``stretch``, starting at 1 per key and incrementing whenever ``value_cols`` change.

    Each key's history is sorted in a single task. For hot keys, use :func:`number_islands_in_blocks`.
    """
    values = struct(*value_cols)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged = df.withColumn("changed", ~values.eqNullSafe(lag(values).over(key_window)))
    return flagged.withColumn("stretch", count_if("changed").over(key_window)).drop(
        "changed"
    )


def number_islands_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute the same result as :func:`number_islands` for histories too large for one task.

    Rows are range-partitioned into blocks, and islands are numbered within each block. A window over one
    row per block then computes each block's offset, merging islands that span a block boundary.
    """
    numbered = number_islands(
        assign_range_blocks(df, *keys, *order_by),
        [*keys, "block"],
        order_by,
        value_cols,
    )

    values = struct(*value_cols)
    blocks = numbered.groupBy(*keys, "block").agg(
        F.max("stretch").alias("stretches"),
        min_by(values, "stretch").alias("opening"),
        max_by(values, "stretch").alias("closing"),
    )
    block_window = Window.partitionBy(*keys).orderBy("block")
    continues_previous = (
        col("opening").eqNullSafe(lag("closing").over(block_window)).cast("int")
    )
    new_island_counts = blocks.withColumn(
        "begun", col("stretches") - continues_previous
    )
    offsets = new_island_counts.select(
        *keys,
        "block",
        (F.sum("begun").over(block_window) - col("stretches")).alias("offset")
    )
    island_number = col("offset") + col("stretch")
    return numbered.join(offsets, [*keys, "block"]).select(
        *df.columns, island_number.alias("stretch")
    )
