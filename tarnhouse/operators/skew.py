"""Join and partitioning helpers for skewed tables, where one key may account for a large share of the rows.

Adaptive query execution (AQE) can split a skewed join, but does not when one side has just been aggregated on
the join key or when the next step groups by it. Such joins are salted here instead.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tarnhouse.operators.relational import join_null_safe
from tarnhouse.runtime.scratch import materialize

# Rows are counted per hash bucket rather than per key, so hot key detection shuffles and collects little data.
HASH_BUCKETS = 2**14

# One task can process this many rows of a key without becoming a straggler.
MIN_ROWS_PER_PIECE = 100_000

MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a table's ``keys``. ``pieces`` maps each bucket to its number of salt values."""

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: str, counted_in: str | None = None
    ) -> "HotKeys":
        """Detect hot keys in one scan of the key columns. A bucket is skewed above twice its share of an even split.

        If the input is already aggregated, ``counted_in`` names the column holding each key's row count.
        """
        bucket_counts = rows.groupBy(_hash_bucket(keys)).agg(
            F.sum(counted_in or lit(1)).alias("count")
        )
        large_buckets = dict(
            bucket_counts.filter(col("count") > MIN_ROWS_PER_PIECE).collect()
        )
        rows_per_salt = max(
            2 * sum(large_buckets.values()) // HASH_BUCKETS, MIN_ROWS_PER_PIECE
        )
        return cls(
            keys,
            {
                bucket: math.ceil(n / rows_per_salt)
                for bucket, n in large_buckets.items()
                if n > rows_per_salt
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-skewed keys and those with hot keys."""
        is_hot = self._piece_count() > 1
        return rows.filter(~is_hot), rows.filter(is_hot)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the skewed ``rows`` to ``lookup`` on the keys and ``also_on``, using null-safe equality.

        ``how`` is inner, left, semi or anti. The rows of a hot key are distributed across its salt values, and
        its lookup rows are replicated for each one. The salt is derived from the input partition id, which
        also spreads identical rows and, unlike a random salt, is stable across task retries.
        """
        if not self:
            return join_null_safe(rows, lookup, [*self.keys, *also_on], how)
        salted = rows.withColumn("salt", spark_partition_id() % self._piece_count())
        replicated_lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), self._piece_count() - 1))
        )
        return join_null_safe(
            salted, replicated_lookup, [*self.keys, *also_on, "salt"], how
        ).drop("salt")

    def _piece_count(self) -> Column:
        if not self:
            return lit(1)
        # A constant array gives an O(1) lookup per row, whereas Spark scans a map's keys linearly.
        salt_counts_json = json.dumps(
            [self.pieces.get(bucket, 1) for bucket in range(HASH_BUCKETS)]
        )
        return from_json(lit(salt_counts_json), "ARRAY<INT>")[_hash_bucket(self.keys)]


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and apply :meth:`HotKeys.join`. ``rows`` should be cheap to scan twice, like a stored table."""
    return HotKeys.of(rows, *keys).join(rows, lookup, how)


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within the threshold, to avoid shuffling the other side."""
    return broadcast(lookup) if fits_broadcast(size_bytes) else lookup


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row of a stored table, like a window function but with hot keys salted."""
    aggregated = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_skewed(rows, aggregated, keys)


def deduplicate_within_batches(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per ``key`` within each Arrow batch, without a shuffle.

    In a streaming query, Spark deduplicates only after the shuffle, so all duplicates of a row would go to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(order_by, "descending")])
            yield sorted_batch.take(
                pc.index_in(pc.unique(sorted_batch[key]), value_set=sorted_batch[key])
            )

    return rows.mapInArrow(deduplicate, rows.schema)


def assign_range_blocks(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows into evenly sized blocks, numbered in ``block``, for windows too large for one task."""
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "block", spark_partition_id()
    )
    # Range boundaries are resampled in every query, so materialize the blocks before they are reused.
    return materialize(partitioned, "blocks")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(HASH_BUCKETS)).cast("int")
