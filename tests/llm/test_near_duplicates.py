"""Tests for the metric-space similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tarnhouse.llm import metric_join, queries
from tarnhouse.llm.metric_join import find_all_edges, find_spanning_edges
from tarnhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings
from tests.llm import brute
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, disk_traffic


def _make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        brute.find_near_duplicate_groups(sample_docs),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    at_threshold = [
        (1, _make_numbered_words(0, 104)),
        (2, _make_numbered_words(0, 84).upper()),
    ]
    below_threshold = [
        (3, _make_numbered_words(200, 304)),
        (4, _make_numbered_words(200, 283)),
    ]
    chain = [
        (30 - step, _make_numbered_words(1000 + 10 * step, 1104 + 10 * step))
        for step in range(12)
    ]
    rows = at_threshold + below_threshold + chain + make_edge_case_rows()
    actual = near_duplicate_groups(
        documents(spark, rows, "key", "node", "size", "component_id")
    ).collect()
    assert_same_rows(actual, brute.find_near_duplicate_groups(rows))
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[doc_id] for doc_id in (2, 4, 30, 9005, 9003)] == [
        1,
        4,
        19,
        9004,
        9003,
    ]


@pytest.mark.parametrize("percent", [60, 80])
def test_recursive_partitioning_and_tiling_preserve_groups(spark, percent):
    footer = generate_text(0, 12)
    texts = [
        f"{replace_random_words(generate_text(n // 3 + 1, 90), n, n % 3 * 2)} {footer}"
        for n in range(300)
    ]
    texts += [
        replace_random_words(generate_text(5000, 100), n, 1 + n % 4)
        for n in range(300, 450)
    ]
    texts += [_make_numbered_words(7 * step, 7 * step + 90) for step in range(60)]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        documents(spark, rows), percent=percent, capacity=2000
    )
    assert_same_rows(groups_df, brute.find_near_duplicate_groups(rows, percent=percent))


def test_join_returns_each_similar_pair_once(spark):
    rows = [
        (n, replace_random_words(generate_text(min(n // 4, 12), 150), n, 1 + n % 3))
        for n in range(90)
    ]
    shingles = [brute.build_shingle_set(text) for _, text in rows]
    pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(90), 2)
    ]
    edges_df, members_df = similar_pairs(
        documents(spark, [*rows, (90, rows[7][1]), (91, None)]), capacity=3000
    )
    assert_same_rows(edges_df, [pair for pair in pairs if pair[2] >= 0.8])
    assert_same_rows(members_df, [*((n, n) for n in range(90)), (90, 7)])


def test_large_near_duplicate_group_yields_about_one_edge_per_node(spark):
    rows = [(node, 51, list(range(50))) for node in range(3000)]
    shingles_df = create_literal_dataframe(
        spark, rows, "node BIGINT, size INT, shingles ARRAY<BIGINT>"
    )
    assert 2999 <= find_spanning_edges(shingles_df, 80, capacity=10_000).count() <= 3100


def _make_shingle_variants(n_variants: int) -> list[tuple]:
    """Build variants of a 60-shingle template, replacing some shingles with rare ones shared by a few variants."""
    rng = random.Random(1)
    rows = []
    for node in range(n_variants):
        rare_shingles = sorted(rng.sample(range(n_variants), 2 + node % 8))
        rows.append(
            (
                node,
                60,
                rare_shingles
                + sorted(
                    rng.sample(
                        range(n_variants, n_variants + 60), 60 - len(rare_shingles)
                    )
                ),
            )
        )
    return rows


def _find_similar_variant_pairs(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [set(shingles) for _, _, shingles in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (a, b, overlap / (120 - overlap))
        for a, b, overlap in pairs
        if 100 * overlap >= 80 * (120 - overlap)
    ]


def test_template_variants_have_bounded_replication_across_windows(spark):
    rows = _make_shingle_variants(600)
    unrelated_rows = [
        (node, 60, list(range(100 * node, 100 * node + 60)))
        for node in range(600, 1200)
    ]
    shingles_df = create_literal_dataframe(
        spark, rows + unrelated_rows, "node BIGINT, size INT, shingles ARRAY<BIGINT>"
    )
    with disk_traffic(spark) as io_metrics:
        edges_df = find_all_edges(shingles_df, 80, capacity=12_000)
    assert_same_rows(edges_df, _find_similar_variant_pairs(rows))
    assert io_metrics["shuffled_rows"] <= 24 * shingles_df.count()


def test_multiple_region_batches_return_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "_WAVE_REGIONS", 1)
    rows = _make_shingle_variants(200)
    shingles_df = create_literal_dataframe(
        spark, rows, "node BIGINT, size INT, shingles ARRAY<BIGINT>"
    )
    assert_same_rows(
        find_all_edges(shingles_df, 80, capacity=4000),
        _find_similar_variant_pairs(rows),
    )


def test_disk_io_is_bounded_with_common_phrases(spark):
    phrases = [generate_text(-n, 40) for n in range(1, 400)]
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{generate_text(50 * n + k, 50)} {rng.choice(phrases)}" for k in range(20)
        )
        for n in range(200)
    ]
    rows = list(enumerate([*texts, replace_random_words(texts[0], 1, 5)]))
    docs_df = documents(spark, rows).localCheckpoint()
    with disk_traffic(spark) as io_metrics:
        actual = near_duplicate_groups(docs_df).collect()
    assert_same_rows(actual, brute.find_near_duplicate_groups(rows))
    assert io_metrics["bytes"] <= 32 * sum(row.n_shingles for row in actual)


def test_counts_shingles_across_multiple_passes_and_arrow_batches(spark):
    rows = [
        (n, replace_random_words(generate_text(n // 3, 300), n, 4 * (n % 3)))
        for n in range(150)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups_df = near_duplicate_groups(documents(spark, rows), capacity=2000)
    assert_same_rows(groups_df, brute.find_near_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, other_text),
        (1, ""),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "key", "count"))
    assert deduplicated_df.columns == ["doc_id", "text", "key", "count"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 8]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
