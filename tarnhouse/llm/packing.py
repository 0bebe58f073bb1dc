"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's length distribution
and packs about as efficiently as the full corpus would. Each group is packed by :mod:`tarnhouse.llm.bin_search`.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tarnhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tarnhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from tarnhouse.llm.texts import (
    WorkerSingleton,
    chunk_ranges,
    text_bytes,
    unique_column_name,
)
from tarnhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_encoder
from tarnhouse.runtime.scratch import materialize_with_metrics

CAPACITY = 2048
PIECES_PER_GROUP = 16_384


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    The vocabulary is loaded from ``tokenizer_path``. Each output row holds the ``doc_id``, the 0-based ``piece``
    index, its ``start`` offset in the document, its ``length`` and its token ``ids`` (32-bit little-endian).
    Null or empty text yields one piece containing only ``eos_id``. Every input row is processed independently,
    including rows with null or duplicate ids. Other columns are ignored.
    """
    split_batches = partial(
        _cut,
        encoder=broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id),
        capacity=capacity,
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        split_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Every row, including duplicates, is assigned exactly once, and empty input yields no sequences. Lengths must be
    between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved.
    """
    id_col = unique_column_name(pieces, "row")
    length = col("length")
    materialized_df, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        ),
        "pieces",
        short=count_if(length < capacity),
        invalid=count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["invalid"]:
        raise ValueError(
            f"{metrics['invalid']} pieces have no length between 1 and {capacity}."
        )

    items = materialized_df.select(col(id_col).alias("row"), length.cast("long"))
    full_df = items.filter(length == capacity).select(
        "row", col("row").alias("sequence_id"), lit(0).alias("offset")
    )
    n_groups = max(1, math.ceil(metrics["short"] / pieces_per_group))
    short_df = items.filter(length < capacity).withColumn(
        "group", pmod(xxhash64("row"), lit(n_groups))
    )
    # Groups are small but CPU-intensive, so set the partition count explicitly instead of basing it on data size.
    n_tasks = min(
        4 * n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    packed = short_df.repartition(n_tasks, "group").groupBy("group")
    packed = packed.applyInArrow(
        lambda group: _pack_group(group, capacity),
        "row BIGINT, sequence_id BIGINT, offset BIGINT",
    )
    return materialized_df.join(
        packed.unionByName(full_df).withColumnRenamed("row", id_col), id_col
    ).drop(id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``offsets`` and ``doc_ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _cut(
    batches: Iterable[pa.RecordBatch], encoder: WorkerSingleton[Encoder], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"]):
            token_ids, token_offsets = encoder.get().encode(batch["text"][row_slice])
            piece_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            boundaries = np.append(
                token_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": binary_array(
                        token_ids, boundaries * TOKEN_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one group, using each sequence's first row id as its ``sequence_id``.

    Rows are sorted first so that task retries are deterministic.
    """
    group = group.sort_by("row")
    lengths = group["length"].to_numpy().tolist()
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), lengths, capacity)
    packed = group.take([item for items in bins for item in items])
    bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
    bin_starts = bin_offsets[offsets_to_row_indices(bin_offsets)]
    row_ids = packed["row"].to_numpy()
    offsets = lengths_to_offsets(packed["length"].to_numpy())
    return pa.table(
        {
            "row": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": offsets[:-1] - offsets[bin_starts],
        }
    )
