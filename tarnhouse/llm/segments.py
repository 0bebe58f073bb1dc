"""Split texts into overlapping segments so that equal byte windows can be shuffled to the same task.

A window's anchor is its minimizer: the short substring with the smallest hash (Roberts et al.,
2004). Equal windows have the same anchor at the same offset. A segment is a run of consecutive windows
that share an anchor, so every window belongs to exactly one segment, and a window whose anchor occurs
nowhere else cannot be a duplicate.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tarnhouse.llm.arrays import flatten_binary, run_start_mask, mix64
from tarnhouse.llm.bwt import symbols_at_each_byte

MAX_WINDOW = 2**12
_POSITION_BITS = 15

# Windows are scanned in fixed-size blocks, regardless of text length.
_BLOCK = 2**_POSITION_BITS - MAX_WINDOW
_BLOCKS_PER_BATCH = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per segment of each ``text``, with the text's ``key`` and the segment's ``start`` and ``length``.

    Each row also has the ``anchor`` hash, the anchor's offset in the segment (``lead``) and a content ``digest``.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, start INT, length INT, lead INT, anchor BIGINT, digest BIGINT"
    )
    return texts.select("key", "text").mapInArrow(
        partial(_scan_segments, window=window), schema
    )


def split_segments(
    segments: DataFrame, window: int, offsets_per_part: int
) -> DataFrame:
    """Split segments into parts with longer, more selective anchors. Requires the ``bytes`` column.

    Windows are bucketed by anchor offset. All windows in a bucket cover a common substring around the anchor,
    which becomes that part's anchor; with one offset per part, it is the whole window. Each part has the
    segment columns, plus its offset (``shift``) within its ``parent`` segment.
    """
    lead, part_number = col("lead"), col("number")
    last_lead = lead - (F.length("bytes") - window)
    part_numbers = sequence(
        floor(last_lead / offsets_per_part), floor(lead / offsets_per_part)
    )
    min_lead = part_number * offsets_per_part
    max_lead = least(lead, (part_number + 1) * offsets_per_part - 1)
    shift = (lead - max_lead).cast("int")
    part_bytes = substring(
        "bytes",
        shift + 1,
        (max_lead - greatest(min_lead, last_lead) + window).cast("int"),
    )
    anchor_bytes = substring(
        "bytes", (lead - min_lead + 1).cast("int"), window - offsets_per_part + 1
    )
    return segments.withColumn("number", explode(part_numbers)).select(
        struct("anchor", "digest").alias("parent"),
        shift.alias("shift"),
        xxhash64("anchor", part_number, anchor_bytes).alias("anchor"),
        xxhash64(part_bytes).alias("digest"),
        max_lead.cast("int").alias("lead"),
        "copies",
        part_bytes.alias("bytes"),
    )


def _scan_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_binary(batch["text"])
        for block_starts in batched(
            range(0, len(data) - window + 1, _BLOCK), _BLOCKS_PER_BATCH
        ):
            block_runs = (
                _find_anchor_runs(
                    data[block_start : block_start + _BLOCK + window - 1],
                    block_start,
                    window,
                )
                for block_start in block_starts
            )
            run_starts, run_stops, anchor_positions, anchor_hashes = map(
                np.concatenate, zip(*block_runs, strict=True)
            )

            # A window contained in a text has its anchor in that text, so clip each run to its anchor's text.
            text_idx = np.searchsorted(offsets, anchor_positions, "right") - 1
            start = np.maximum(run_starts, offsets[text_idx])
            end = np.minimum(run_stops + window - 1, offsets[text_idx + 1])
            valid_idx = np.flatnonzero(end - start >= window)
            text_idx = text_idx[valid_idx]
            start = start[valid_idx]
            end = end[valid_idx]
            contents = map(
                memoryview(data).__getitem__, map(slice, start.tolist(), end.tolist())
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "start": (start - offsets[text_idx]).astype(np.int32),
                    "length": (end - start).astype(np.int32),
                    "lead": (anchor_positions[valid_idx] - start).astype(np.int32),
                    "anchor": anchor_hashes[valid_idx].view(np.int64),
                    "digest": np.fromiter(
                        map(xxh3_64_intdigest, contents), np.uint64, len(valid_idx)
                    ).view(np.int64),
                }
            )


def _find_anchor_runs(
    block: np.ndarray, block_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, stop, anchor position and anchor hash of each run of windows in the block."""
    hashes = _anchor_hashes(block, window)
    anchors = _sliding_window_minima(hashes, window - (len(block) - len(hashes)))
    run_starts = np.flatnonzero(run_start_mask(anchors))
    anchor_positions = (anchors[run_starts] & (2**_POSITION_BITS - 1)).astype(np.int64)
    return (
        block_start + run_starts,
        block_start + np.append(run_starts[1:], len(anchors)),
        block_start + anchor_positions,
        mix64(hashes[anchor_positions]),
    )


def _anchor_hashes(block: np.ndarray, window: int) -> np.ndarray:
    """Hash every candidate anchor. Anchors are up to a third of a window long, so chance matches are rare."""
    length = min(8, window)
    hashes = (
        symbols_at_each_byte(block, length)[: len(block) - length + 1]
        * _HASH_MULTIPLIER
    )
    while 2 * length <= window // 3:
        hashes = (
            (hashes[:-length] ^ hashes[:-length] >> np.uint64(32)) + hashes[length:]
        ) * _HASH_MULTIPLIER
        length *= 2
    return hashes


def _sliding_window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum high bits of every ``window_size`` consecutive hashes, packed with their first position."""
    minima = (hashes >> np.uint64(32 + _POSITION_BITS)).astype(
        np.uint32
    ) << _POSITION_BITS
    minima |= np.arange(len(hashes), dtype=np.uint32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima
