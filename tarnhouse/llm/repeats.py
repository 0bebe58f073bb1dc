"""Exact substring deduplication: remove every substring of a minimum length that occurs more than once.

No corpus-wide suffix array is built. Texts are split into segments such that equal substrings fall in segments
with the same anchor (:mod:`tarnhouse.llm.segments`). Segments with a unique anchor are filtered out, and
identical segments are shuffled once, with a copy count. Each task then computes the Burrows-Wheeler transform
(BWT) of each shard of its segments and merges the results (:mod:`tarnhouse.llm.bwt`). Intervals that are still
tied at the minimum length are the duplicates.

Substrings are compared byte by byte. Only whole segments are treated as identical based on hashes: a 64-bit
hash of the anchor and a 64-bit hash of the content.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tarnhouse.llm import bwt
from tarnhouse.llm.arrays import (
    flatten_binary,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from tarnhouse.llm.segments import MAX_WINDOW, find_segments, split_segments
from tarnhouse.llm.texts import (
    chunk_ranges,
    document_key,
    text_bytes,
    unique_column_name,
)
from tarnhouse.operators.skew import HotKeys, join_skewed
from tarnhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    short_lived_shuffles,
)

MIN_BYTES = 200

# Anchors with more distinct segments than this are split further to keep each merge small.
SEGMENTS_PER_ANCHOR = 512

# Shards and merges are sized to fit in the CPU cache.
SHARD_BYTES, MERGE_BYTES = 2**15, 2**17

_SEGMENT_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add ``spans`` (the duplicate byte ranges of ``text``) and ``kept`` (the remaining bytes) to each document.

    A byte of the UTF-8 text is a duplicate if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same or another document. Overlapping occurrences count, as does the first occurrence. ``spans``
    lists the maximal runs of duplicate bytes in order, each with a ``start`` and an exclusive ``stop``.

    Null text is treated as empty. Every row is a document, even if its ``doc_id`` is null or not unique, so duplicate
    rows count as duplicate text. Empty input returns no rows. Existing ``spans`` and ``kept`` columns are overwritten.
    """
    spans_col = unique_column_name(docs, "covered")
    result_col = unique_column_name(docs, "cut")
    with_spans = _with_covering_spans(docs, spans_col, min_bytes, segments_per_anchor)
    with_spans = with_spans.withColumn(
        result_col,
        arrow_udf(_remove_spans_from_bytes, f"spans {_SPANS_TYPE}, kept BINARY")(
            text_bytes(), spans_col
        ),
    )
    return with_spans.withColumns(
        {"spans": col(result_col)["spans"], "kept": col(result_col)["kept"]}
    ).drop(spans_col, result_col)


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans identified by :func:`find_duplicate_spans` from each document's ``text``.

    A multi-byte character split by a span boundary is removed entirely. Documents fully covered by duplicate
    spans are dropped. Documents without duplicates are unchanged, including those with null or empty text.
    """
    spans_col = unique_column_name(docs, "covered")
    with_spans = _with_covering_spans(docs, spans_col, min_bytes, SEGMENTS_PER_ANCHOR)
    spans = col(spans_col)
    gap_starts = array_prepend(spans["stop"], 0)
    gap_stops = array_append(spans["start"], octet_length("text"))
    has_gap = array_contains(
        zip_with(gap_starts, gap_stops, lambda start, stop: start < stop), True
    )
    is_unchanged = size(spans) == 0
    remaining_text = arrow_udf(_remove_spans_from_text, "STRING")(
        text_bytes(when(~is_unchanged, col("text"))), spans
    )
    text = when(is_unchanged, col("text")).otherwise(remaining_text)
    return (
        with_spans.filter(is_unchanged | has_gap)
        .withColumn("text", text)
        .drop(spans_col)
    )


def _with_covering_spans(
    docs: DataFrame, output_col: str, window: int, segments_per_anchor: int
) -> DataFrame:
    """Add a column of sorted spans covering the duplicates. Spans may overlap, but their stops are non-decreasing."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}.")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        occurrences, hot_keys = _filter_shared_anchors(find_segments(texts, window))
        distinct_segments = occurrences.groupBy(*_SEGMENT_KEYS).agg(
            count("*").alias("copies"),
            F.min(struct("key", "start", "length", "lead")).alias("first"),
        )
        segments = materialize(
            _with_segment_bytes(
                distinct_segments.select(*_SEGMENT_KEYS, "copies", "first.*"), texts
            ),
            "segments",
        )
        duplicate_ranges = materialize(
            _find_duplicate_ranges(
                segments, window, window, segments_per_anchor
            ).distinct(),
            "repeats",
        )
        release(segments)
        span = struct(
            (col("start") + col("begin")).alias("start"),
            (col("start") + col("end")).alias("stop"),
        )
        doc_spans = (
            hot_keys.join(occurrences, duplicate_ranges, also_on=["digest"])
            .select("key", span.alias("span"))
            .repartition("key")
        )
        doc_spans = (
            doc_spans.distinct()
            .groupBy("key")
            .agg(sort_array(collect_list("span")).alias(output_col))
        )
        doc_spans = materialize(doc_spans, "spans")
        release(occurrences, duplicate_ranges)

    join_key = unique_column_name(docs, "key")
    doc_spans = doc_spans.withColumnRenamed("key", join_key).hint("shuffle_hash")
    with_spans = (
        docs.withColumn(join_key, document_key())
        .join(doc_spans, join_key, "left")
        .drop(join_key)
    )
    return with_spans.withColumn(
        output_col, coalesce(output_col, array().cast(_SPANS_TYPE))
    )


def _filter_shared_anchors(occurrences: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Materialize the segments whose anchor occurs more than once. Also return the hot keys (anchors too frequent for one task)."""
    occurrences = materialize(occurrences, "places")
    shared_anchors = (
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    hot_keys = HotKeys.of(occurrences, "anchor")
    candidates = materialize(
        hot_keys.join(occurrences, shared_anchors.hint("shuffle_hash"), "semi"),
        "places",
    )
    release(occurrences)
    return candidates, hot_keys


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each segment's ``bytes``. Requests are grouped by text to avoid copying a long text once per segment."""
    segment_list = collect_list(
        struct(*_SEGMENT_KEYS, "copies", "lead", "start", "length")
    ).alias("wanted")
    requests = texts.join(
        segments.groupBy("key").agg(segment_list).hint("shuffle_hash"), "key"
    ).drop("key")
    return requests.mapInArrow(
        _extract_segment_bytes,
        "anchor BIGINT, digest BIGINT, copies BIGINT, lead INT, bytes BINARY",
    )


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_ranges(batch["text"]):
            data, offsets = flatten_binary(batch["text"][rows])
            segment_lists = batch["wanted"][rows]
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            starts = (
                np.repeat(offsets[:-1], segment_lists.value_lengths().to_numpy())
                + segments["start"].to_numpy()
            )
            ranges = map(
                slice,
                starts.tolist(),
                (starts + segments["length"].to_numpy()).tolist(),
            )
            segment_bytes = pa.array(
                map(data.tobytes().__getitem__, ranges), pa.binary()
            )
            yield segments.drop_columns(["start", "length"]).append_column(
                "bytes", segment_bytes
            )


def _find_duplicate_ranges(
    segments: DataFrame, window: int, offsets_per_part: int, segments_per_anchor: int
) -> DataFrame:
    """Find the [``begin``, ``end``) ranges covered by runs of duplicate windows in materialized, distinct segments.

    Segments of a skewed anchor are split into parts and searched recursively. In the worst case, recursion
    stops at single windows, where all segments with the same anchor are identical.
    """
    skewed_anchors = (
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > segments_per_anchor)
        .select("anchor")
    )
    skewed_anchors, metrics = materialize_with_metrics(
        skewed_anchors, "crowded", anchors=count("*")
    )
    if not metrics["anchors"] or offsets_per_part == 1:
        return _search_segments(segments, window)

    offsets_per_part = max(1, offsets_per_part // 6)
    hot_keys = HotKeys.of(segments, "anchor")
    parts = materialize(
        split_segments(
            hot_keys.join(segments, skewed_anchors, "semi"), window, offsets_per_part
        ),
        "parts",
    )
    distinct_parts = parts.groupBy(*_SEGMENT_KEYS, "lead", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    part_ranges = _find_duplicate_ranges(
        materialize(distinct_parts, "segments"),
        window,
        offsets_per_part,
        segments_per_anchor,
    )
    parent_bounds = [
        (col("shift") + col(name)).alias(name) for name in ("begin", "end")
    ]
    skewed_ranges = join_skewed(
        parts.select("parent", "shift", *_SEGMENT_KEYS), part_ranges, _SEGMENT_KEYS
    )
    return _search_segments(
        hot_keys.join(segments, skewed_anchors, "anti"), window
    ).unionByName(skewed_ranges.select("parent.*", *parent_bounds))


def _search_segments(segments: DataFrame, window: int) -> DataFrame:
    by_anchor = (
        segments.select(*_SEGMENT_KEYS, "copies", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search = partial(_search_partition, window=window)
    return by_anchor.mapInArrow(
        search, "anchor BIGINT, digest BIGINT, begin INT, end INT"
    )


def _search_partition(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in segments sorted by anchor, processing a few complete anchor groups at a time."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in chunk_ranges(batch["bytes"], MERGE_BYTES):
            segments = pa.concat_batches([*pending, batch[rows]])
            anchors = segments["anchor"].to_numpy()
            last_group_start = int(np.searchsorted(anchors, anchors[-1]))
            pending = [segments[last_group_start:]]
            if last_group_start:
                yield _merge_shards(segments[:last_group_start], window)
    for segments in pending:
        yield _merge_shards(segments, window)


def _merge_shards(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    strings = segments["bytes"]
    width = bwt.symbol_width(window)
    ranges = list(chunk_ranges(strings, SHARD_BYTES))
    shards = [bwt.transform(*flatten_binary(strings[rows]), width) for rows in ranges]
    segment_idx = np.concatenate(
        [rows.start + shard.string for rows, shard in zip(ranges, shards, strict=True)]
    )
    start = np.concatenate([shard.start for shard in shards])
    merged = bwt.merge(
        shards,
        window // width,
        (segments["copies"].to_numpy() > 1)[segment_idx],
        start >= window,
    )

    window_keys = np.sort(segment_idx[merged.rows] << 32 | start[merged.rows])
    run_starts = np.flatnonzero(
        run_start_mask(window_keys - np.arange(len(window_keys)))
    )
    segment_idx, begin = np.divmod(window_keys[run_starts], 2**32)
    end = begin + np.diff(run_starts, append=len(window_keys)) + window - 1
    matches = segments.select(_SEGMENT_KEYS).take(segment_idx)
    return matches.append_column("begin", pa.array(begin, pa.int32())).append_column(
        "end", pa.array(end, pa.int32())
    )


def _split_around_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[pa.Array, Iterator[list[bytes]]]:
    """Merge each text's overlapping or adjacent spans, and return them with the text fragments outside them."""
    span_offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    is_new_span = run_start_mask(offsets_to_row_indices(span_offsets))
    is_new_span[1:] |= start[1:] > stop[:-1]
    start, stop, span_offsets = (
        start[is_new_span],
        stop[np.roll(is_new_span, -1)],
        lengths_to_offsets(row_sums(is_new_span, span_offsets)),
    )
    starts, stops = start.tolist(), stop.tolist()
    fragments = (
        [
            text[gap_start:gap_stop]
            for gap_start, gap_stop in zip(
                [0, *stops[lo:hi]], [*starts[lo:hi], None], strict=True
            )
        ]
        for text, (lo, hi) in zip(
            texts.to_pylist(), pairwise(span_offsets.tolist()), strict=True
        )
    )
    return (
        list_array(
            pa.StructArray.from_arrays([start, stop], ["start", "stop"]), span_offsets
        ),
        fragments,
    )


def _remove_spans_from_bytes(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for rows in chunk_ranges(texts):
            merged_spans, fragments = _split_around_spans(texts[rows], spans[rows])
            yield pa.StructArray.from_arrays(
                [merged_spans, pa.array(map(b"".join, fragments), pa.binary())],
                ["spans", "kept"],
            )


def _remove_spans_from_text(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for rows in chunk_ranges(texts):
            _, fragments = _split_around_spans(texts[rows], spans[rows])
            yield pa.array(
                [
                    "".join(gap.decode(errors="ignore") for gap in gaps)
                    for gaps in fragments
                ],
                pa.string(),
            )
