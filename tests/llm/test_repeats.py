"""Tests for BWT merging against sorted suffixes, and for duplicate spans against brute-force window counts."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import bwt, queries
from tarnhouse.llm.arrays import flatten_binary
from tarnhouse.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from tests.llm import brute
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=3
)


def _collect_span_results(spans_df):
    return [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in spans_df.collect()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_STRING_LISTS, min_size=1, max_size=3),
    st.integers(1, 3),
    st.integers(1, 4),
)
def test_bwt_merge_computes_suffix_order_and_longest_common_prefixes(
    shards, width, depth
):
    transforms = [
        bwt.transform(*flatten_binary(pa.array(strings)), width) for strings in shards
    ]
    suffixes = [
        strings[string_index][start:]
        for strings, transform in zip(shards, transforms, strict=True)
        for string_index, start in zip(transform.string, transform.start, strict=True)
    ]
    merged = bwt.merge(
        transforms, depth, np.zeros(len(suffixes), bool), np.ones(len(suffixes), bool)
    )

    for row, suffix in enumerate(suffixes):
        max_lcp = max(
            len(os.path.commonprefix([suffix, other]))
            for other in suffixes[:row] + suffixes[row + 1 :]
        )
        assert merged.common[row] == min(depth, max_lcp // width)
    prefixes = [suffixes[row][: depth * width] for row in merged.rows]
    assert prefixes == sorted(prefixes) and set(merged.rows) == set(
        np.flatnonzero(merged.common == depth)
    )
    prefixes_by_interval = defaultdict(set)
    for interval, prefix in zip(merged.intervals, prefixes, strict=True):
        prefixes_by_interval[interval].add(prefix)
    assert sorted(map(len, prefixes_by_interval.values())) == [1] * len(set(prefixes))


def test_sample_spans_match_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        brute.build_repeated_span_report(sample_docs),
    )


def test_handles_edge_cases_and_minimum_span_length_boundary(spark):
    passage = generate_text(1, 90).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"({passage[-200:]})"),
        (4, passage[-200:]),
    ]
    rows += make_edge_case_rows()
    spans_df = find_duplicate_spans(
        documents(spark, rows, "key", "spans", "cut", "covered", "start")
    )
    actual = _collect_span_results(spans_df)
    assert_same_rows(actual, brute.find_repeated_spans(rows, 200))
    assert {(1, 0), (3, 1), (4, 1), (9011, 1)} <= {
        (doc_id, len(spans)) for doc_id, spans, _ in actual
    }
    assert spans_df.columns == [
        "doc_id",
        "text",
        "key",
        "spans",
        "cut",
        "covered",
        "start",
        "kept",
    ]


@pytest.mark.parametrize("length", [37, 200])
def test_splitting_skewed_anchors_preserves_exact_spans(spark, length):
    shared_text = generate_text(0, 60)
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {replace_random_words(shared_text, n, n % 2)[n:]} {generate_text(-n - 100, 40)}",
        )
        for n in range(1, 60)
    ]
    spans_df = find_duplicate_spans(
        documents(spark, rows), length, segments_per_anchor=3
    )
    assert_same_rows(
        _collect_span_results(spans_df), brute.find_repeated_spans(rows, length)
    )


def test_span_removal_drops_partial_utf8_characters_and_emptied_documents(spark):
    shared_text = "0123456789abcdef"
    rows = [
        (1, f"caf{shared_text}é!"),
        (2, f"tea{shared_text}è?"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (6, "untouched"),
    ]
    deduplicated_df = remove_duplicate_spans(
        documents(spark, rows, "key"), min_bytes=16
    )
    expected = [(1, "caf!"), (2, "tea?"), (4, None), (5, ""), (6, "untouched")]
    assert_same_rows(deduplicated_df, [(*row, "extra") for row in expected])


def test_handles_empty_input(spark):
    assert find_duplicate_spans(documents(spark, [])).count() == 0
