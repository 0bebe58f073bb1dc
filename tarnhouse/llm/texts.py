"""Utilities for vectorised text processing in Spark tasks, using chunks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from tarnhouse.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    row_sums,
)

# Target number of bytes a task processes at a time. Texts are never split, so a chunk can be larger.
CHUNK_BYTES = 2**21


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def document_key() -> Column:
    """Build a key that identifies a document even when ``doc_id`` is null or duplicated.

    Only duplicate rows share a key. Keys sort by id, with null ids last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("number"),
        F.hash("text").alias("variant"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of approximately ``chunk_bytes`` bytes each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
        if stop > start
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole, UTF-8 encoded texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_ranges(texts):
                yield func(texts[row_slice])

    return arrow_udf(process_batches, result_type)(text_bytes(text))


class WorkerSingleton[Tool]:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments must be plain data of bounded size, such as a vocabulary or model weights.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Tool:
        state = self._shared.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``offsets`` mark the start of each text."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        data, byte_offsets = flatten_binary(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = byte_offsets[:-1][np.diff(byte_offsets) > 0]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = data[is_word_byte]
        words = binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        ).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            lengths_to_offsets(row_sums(is_word_start, byte_offsets)),
            words.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return row_sums(vocab_values[self.codes], self.offsets)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
