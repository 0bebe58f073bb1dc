"""Compute shingle document frequencies without materializing the shingles.

A text's shingles take about twice the space of the compressed text as hashes, and about four times as shuffle
rows. The texts are therefore materialized in small chunks and re-shingled on demand. Each chunk sends its distinct
shingles, as one array per hash range, to the task that aggregates that range. Only the counts are shuffled back.
A task receives a shingle once per chunk, regardless of how frequent it is.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnhouse.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    expand_ranges,
)
from tarnhouse.llm.shingles import min_overlap, shingle_sets
from tarnhouse.llm.texts import chunk_ranges, text_bytes
from tarnhouse.runtime.scratch import split_by_key_hash, materialize_batches, release

# A chunk slice is the part of a chunk within one Arrow batch: the rows with ``place`` in [``start``, ``stop``).
# ``first`` is the offset of a hash range within the slice's sorted, distinct shingles.
_COUNTS_SCHEMA = (
    "chunk BIGINT, start BIGINT, stop BIGINT, first BIGINT, holders ARRAY<BIGINT>"
)
_REQUESTS_SCHEMA = f"{_COUNTS_SCHEMA}, bucket BIGINT, shingles ARRAY<BIGINT>"
_SETS_SCHEMA = "node BIGINT, size INT, shingles ARRAY<BIGINT>"


def assign_chunks(texts: DataFrame) -> DataFrame:
    """Assign each ``text`` a size-bounded ``chunk`` and a row index (``place``) in it. Requires unique ``node`` IDs."""

    def add_chunk_columns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_ranges(batch["text"]):
                chunk = batch[rows]
                chunk_id = pa.repeat(chunk["node"][0], len(chunk))
                yield chunk.append_column("chunk", chunk_id).append_column(
                    "place", pa.array(np.arange(len(chunk)))
                )

    schema = "node BIGINT, text BINARY, chunk BIGINT, place BIGINT"
    return texts.select("node", text_bytes().alias("text")).mapInArrow(
        add_chunk_columns, schema
    )


def find_shared_shingles(
    chunks: DataFrame,
    words: int,
    percent: int,
    total_shingles: int,
    shingles_per_task: int,
    shingles_per_wave: int,
) -> DataFrame:
    """Materialize each ``node`` with enough shared shingles to match, with its ``size`` and those ``shingles``, rarest first.

    ``chunks`` is the materialized output of :func:`assign_chunks`. Every text must contain at least one word.
    ``total_shingles`` is the shingle count across all texts.
    """
    n_waves = max(1, math.ceil(total_shingles / shingles_per_wave))
    n_buckets = n_waves * max(
        1, math.ceil(total_shingles / n_waves / shingles_per_task)
    )
    build_requests = partial(
        _build_count_requests, words=words, n_buckets=n_buckets, n_waves=n_waves
    )
    requests = (
        chunks.drop("node").mapInArrow(
            partial(build_requests, wave=wave), _REQUESTS_SCHEMA
        )
        for wave in range(n_waves)
    )
    counts = materialize_batches(
        [
            wave.groupBy("bucket").applyInArrow(
                _count_document_frequencies, _COUNTS_SCHEMA
            )
            for wave in requests
        ],
        "counts",
    )
    waves = zip(
        split_by_key_hash(chunks, "chunk", n_waves),
        split_by_key_hash(counts, "chunk", n_waves),
        strict=True,
    )
    cogrouped = (
        texts.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        for texts, responses in waves
    )
    candidate_sets = [
        wave.applyInArrow(
            lambda texts, responses: _build_candidate_sets(
                texts, responses, words, percent
            ),
            _SETS_SCHEMA,
        )
        for wave in cogrouped
    ]
    materialized = materialize_batches(candidate_sets, "sets")
    release(counts)
    return materialized


def _build_count_requests(
    batches: Iterable[pa.RecordBatch],
    words: int,
    n_buckets: int,
    n_waves: int,
    wave: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``shingles`` and their local document frequencies (``holders``) per chunk slice and ``bucket`` in the wave."""
    for batch in batches:
        slice_starts = np.flatnonzero(
            run_start_mask(batch["chunk"].to_numpy())
        ).tolist()
        for begin, end in zip(
            slice_starts, [*slice_starts[1:], len(batch)], strict=True
        ):
            shingles, doc_freqs = np.unique(
                shingle_sets(batch["text"][begin:end], words)[0], return_counts=True
            )
            buckets = ((shingles >> 32) + 2**31) * n_buckets >> 32
            buckets, bucket_starts, lengths = np.unique(
                buckets, return_index=True, return_counts=True
            )
            buckets, bucket_starts, lengths = (
                column[buckets % n_waves == wave]
                for column in (buckets, bucket_starts, lengths)
            )
            shingle_idx = expand_ranges(bucket_starts, lengths)
            offsets = lengths_to_offsets(lengths)
            start = batch["place"][begin].as_py()
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(batch["chunk"][begin], len(bucket_starts)),
                    "start": np.full(len(bucket_starts), start),
                    "stop": np.full(len(bucket_starts), start + end - begin),
                    "first": bucket_starts,
                    "holders": list_array(doc_freqs[shingle_idx], offsets),
                    "bucket": buckets,
                    "shingles": list_array(shingles[shingle_idx], offsets),
                }
            )


def _count_document_frequencies(requests: pa.Table) -> pa.Table:
    """Return the global document frequencies (``holders``) of the shingles in one bucket's requests."""
    shingles, offsets = flatten_lists(requests["shingles"])
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, flatten_lists(requests["holders"])[0]).astype(
        np.int64
    )[codes]
    return requests.select(["chunk", "start", "stop", "first"]).append_column(
        "holders", list_array(doc_freqs, offsets)
    )


def _build_candidate_sets(
    texts: pa.Table, responses: pa.Table, words: int, percent: int
) -> pa.Table:
    """Build the shingle sets that meet the minimum overlap, from one chunk's texts and count responses."""
    texts = texts.sort_by("place")
    shingles, offsets = shingle_sets(texts["text"].combine_chunks(), words)
    doc_freqs = np.zeros(len(shingles), np.int64)
    starts = responses["start"].to_numpy()
    stops = responses["stop"].to_numpy()
    for start, stop in set(zip(starts.tolist(), stops.tolist(), strict=True)):
        slice_responses = responses.filter((starts == start) & (stops == stop))
        span = slice(offsets[start], offsets[stop])
        distinct_shingles, codes = np.unique(shingles[span], return_inverse=True)
        distinct_freqs, (counts, count_offsets) = np.zeros(
            len(distinct_shingles), np.int64
        ), flatten_lists(slice_responses["holders"])
        distinct_freqs[
            expand_ranges(slice_responses["first"].to_numpy(), np.diff(count_offsets))
        ] = counts
        doc_freqs[span] += distinct_freqs[codes]

    sizes = np.diff(offsets)
    n_shared = row_sums(doc_freqs > 1, offsets)
    text_idx = offsets_to_row_indices(offsets)
    is_candidate = n_shared >= min_overlap(sizes, percent)
    shared_idx = np.flatnonzero((doc_freqs > 1) & is_candidate[text_idx])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    sorted_shingles = shingles[
        shared_idx[np.lexsort((doc_freqs[shared_idx], text_idx[shared_idx]))]
    ]
    return pa.table(
        {
            "node": texts["node"].filter(is_candidate),
            "size": sizes[is_candidate].astype(np.int32),
            "shingles": list_array(
                sorted_shingles, lengths_to_offsets(n_shared[is_candidate])
            ),
        }
    )
