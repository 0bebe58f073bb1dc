"""Tests for the quality classifier and quality rules against reference counts and held-out labels."""

import zlib

import numpy as np
from pyspark.sql.functions import col

from tarnhouse.llm import queries
from tarnhouse.llm.isolation_forest import fit_isolation_forest
from tarnhouse.llm.quality_classifier import fit_quality
from tarnhouse.llm.quality_rules import apply_quality_rules, calibrate_threshold
from tarnhouse.runtime.literals import create_literal_dataframe
from tests.llm import brute
from tests.llm.corpora import (
    documents,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _compute_expected_base_metrics(docs) -> list[tuple]:
    doc_counts = [(doc_id, brute.compute_quality_counts(text)) for doc_id, text in docs]
    return [
        (doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in doc_counts
    ]


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir, sample_labels):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == _is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    assert (
        np.mean(
            [row.predicted == sample_labels[row.doc_id]["quality"] for row in eval_rows]
        )
        >= 0.97
    )
    assert not any(
        _is_held_out(row.doc_id)
        for row in queries.training_labels(spark, sample_dir, "quality").collect()
    )


def test_subword_features_generalize_to_unseen_words_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 12).replace(" ", f"{n}zq " if n % 2 else f"{n} "))
        for n in range(2400)
    ]
    docs_df = documents(spark, rows)
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(2200)])
    model = fit_quality(docs_df, labels_df, bucket_bits=14)
    eval_rows = model.score(docs_df.filter("doc_id >= 2200")).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in eval_rows)
    assert np.array_equal(
        model.embeddings,
        fit_quality(docs_df.repartition(7), labels_df, bucket_bits=14).embeddings,
    )


def test_classifier_scores_edge_cases_with_and_without_labels(spark):
    docs_df = documents(spark, make_edge_case_rows(), "score", "label", "shard")
    labels_df = create_labels_df(
        spark,
        [
            (9001, 0),
            (9003, 0),
            (9006, 1),
            (9006, 1),
            (2**62, 1),
            (None, 1),
            (9004, None),
        ],
    )
    scored_rows = fit_quality(docs_df, labels_df).score(docs_df).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1

    untrained_model = fit_quality(docs_df.limit(0), labels_df)
    assert untrained_model.score(docs_df).select("score").distinct().collect() == [
        (0.5,)
    ]
    assert untrained_model.score(docs_df.limit(0)).count() == 0


def test_rules_match_reference_counts_and_held_out_labels(
    spark, sample_dir, sample_docs, sample_labels
):
    rows = (
        queries.rule_verdicts(spark, sample_dir).select(*BASE_COLUMNS, "kept").collect()
    )
    assert_same_rows(
        (row[:-1] for row in rows), _compute_expected_base_metrics(sample_docs)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [
        row
        for row in rows
        if not row.base_failed
        and _is_held_out(row.doc_id)
        and row.doc_id in sample_labels
    ]
    assert (
        np.mean([row.kept == sample_labels[row.doc_id]["quality"] for row in eval_rows])
        >= 0.97
    )
    assert not all(row.kept for row in eval_rows)


def test_applies_only_base_rules_to_edge_cases_without_labels(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b\na b\r\na b\n \n \n#<|\na b"),
        (2, "x y"),
        (3, "z x y z"),
        (4, generate_text(4, 50)),
    ]
    docs_df = documents(spark, rows, "n_words", "counts", "kept")
    result_df = apply_quality_rules(docs_df, create_labels_df(spark, []))
    assert_same_rows(
        result_df.select(*BASE_COLUMNS), _compute_expected_base_metrics(rows)
    )
    assert result_df.filter(col("kept").eqNullSafe(~col("base_failed"))).count() == len(
        rows
    )
    assert (
        apply_quality_rules(docs_df.limit(0), create_labels_df(spark, [(1, 1)])).count()
        == 0
    )


def test_anomaly_score_increases_with_distance_even_for_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(size=2000), np.zeros(2000)]
    )
    forest = fit_isolation_forest(inliers, resolution=np.array([0.01, 0.1]))
    assert (
        np.diff(forest.anomaly(np.array([[0, 0], [2, 0], [4, 0], [40, 0]]))) > 0
    ).all()
    assert (np.diff(forest.anomaly(np.array([[0, 0], [0, 0.15], [0, 5]]))) > 0).all()


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    scored_rows = [(0.3, 1), (0.4995, 1), (0.45, 1), (0.2, 0), (0.7005, 0), (0.9, 0)]
    assert (
        calibrate_threshold(
            create_literal_dataframe(spark, scored_rows, "anomaly DOUBLE, label INT")
        )
        == 0.6
    )
