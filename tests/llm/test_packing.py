"""Tests for the bin-packing local search, and for packed chunks against reference token IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tarnhouse.llm import queries
from tarnhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps, lower_bound
from tarnhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tarnhouse.llm.tokenizing import TOKEN_DTYPE, tokenizer_file
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows


def _compute_expected_chunks(docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    chunks = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return chunks


def _validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_swap_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, lengths, 10))) == (
        3,
        2,
    )


def test_swaps_two_items_for_one():
    lengths = [11, 7, 4, 4, 6, 7, 1]
    bins = improve_by_swaps([[0, 1, 6], [2, 3, 4], [5]], lengths, 20)
    assert [sum(lengths[item] for item in items) for items in bins] == [20, 20]


def test_local_search_halves_gap_to_lower_bound_on_hard_instance():
    rng = random.Random(0)
    lengths = [rng.randint(400, 900) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    min_bins = lower_bound(lengths, 2048)
    assert len(improve_by_swaps(initial_bins, lengths, 2048)) - min_bins < 0.5 * (
        len(initial_bins) - min_bins
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    for initial_bins in (
        best_fit_decreasing(lengths, 30),
        [[item] for item in range(len(lengths))],
    ):
        bins = improve_by_swaps(initial_bins, lengths, 30)
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)
        assert lower_bound(lengths, 30) <= len(bins) <= len(initial_bins)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, sample_docs):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows(
        (row[:5] for row in rows), _compute_expected_chunks(sample_docs, 2048)
    )
    assert (
        _validate_and_count_sequences(rows, 2048)
        <= lower_bound([row.length for row in rows], 2048) + 1
    )


def test_packs_edge_cases_across_multiple_groups(spark):
    docs_df = documents(spark, make_edge_case_rows(), "length", "ids")
    chunks_df = tokenize_and_split(
        docs_df, tokenizer_file(queries.PACKING_TOKENIZER), capacity=256
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"row": lit(1), "offset": lit(2)}),
        capacity=256,
        pieces_per_group=4,
    )
    rows = packed_df.collect()
    assert_same_rows(
        ((*row[:4], zlib.crc32(row.ids)) for row in rows),
        _compute_expected_chunks(make_edge_case_rows(), 256),
    )

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) == _validate_and_count_sequences(rows, 256)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        and row.row == 1
        for row in rows
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), tokenizer_file(queries.PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(5).toDF("length"), capacity=3)
