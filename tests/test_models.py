"""Tests for model holdout accuracy, label leakage, and behaviour with minimal training data."""

import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from tarnhouse.models.author_identity import resolve_author_names
from tarnhouse.models.forecast import forecast_port_traffic
from tarnhouse.models.kmeans import fit_centroids
from tarnhouse.models.predictions import predict_citations, predict_open_access
from tarnhouse.models.seasons import cluster_port_seasons
from tarnhouse.models.subjects import tag_work_concepts
from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.queries import crossings, works
from tarnhouse.queries.crossings import FIRST_FORECAST_MONTH
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.queries.works import TRAINING_CUTOFF
from tarnhouse.sources.raw_tables import read_raw_table
from tests.rows import make_authorship, make_crossing, make_feed_record, create_raw_df
from tests.support import assert_same_rows, connect_duckdb, on_all_tables

HOLDOUT_FILTER = f"publication_date >= '{TRAINING_CUTOFF}'"


def load_time_series(data_dir: str) -> dict[tuple, dict[date, int]]:
    series = defaultdict(dict)
    for *key, month, total in (
        connect_duckdb(data_dir).sql(load_expected_sql("monthly_totals")).fetchall()
    ):
        series[tuple(key)][month] = total
    return series


def query_current_works(data_dir: str, columns: str, condition: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT {columns} FROM ({load_expected_sql('current_works')}) WHERE {condition}"
        )
        .fetchall()
    )


def create_seasonal_crossings_df(spark, **patterns: list[int]):
    """Create cleaned crossings where each port repeats its monthly counts every year from 2020 through 2024."""
    rows = [
        make_crossing(port, f"{month:02d}/{year}", str(value), state=None)
        for port, values in patterns.items()
        for year in range(2020, 2025)
        for month, value in enumerate(values, 1)
    ]
    return clean_crossings(create_raw_df(spark, "crossings_raw", rows))


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    series = load_time_series(sample_dir)
    training_months = {
        key: sorted(m for m in totals if m < FIRST_FORECAST_MONTH)
        for key, totals in series.items()
    }
    rows = crossings.forecast_port_traffic(spark, sample_dir).collect()
    forecast_months = [
        date(2025 + (3 + offset) // 12, (3 + offset) % 12 + 1, 1)
        for offset in range(12)
    ]
    expected = [
        (*key, m, series[key].get(m))
        for key in series
        if len(training_months[key]) >= 24
        for m in forecast_months
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)

    def median_relative_error(predict) -> float:
        return statistics.median(
            abs(predict(r) - r.actual) / max(r.actual, 1)
            for r in rows
            if r.actual is not None
        )

    assert median_relative_error(
        lambda row: row.forecast
    ) <= 0.75 * median_relative_error(
        lambda row: series[row[:3]][training_months[row[:3]][-1]]
    )


def test_forecast_does_not_leak_holdout_months(spark, sample_dir):
    cleaned_df = clean_crossings(read_raw_table(spark, sample_dir, "crossings_raw"))
    training_df = cleaned_df.filter(col("date") < FIRST_FORECAST_MONTH)
    assert_same_rows(
        *(
            forecast_port_traffic(df, FIRST_FORECAST_MONTH).drop("actual")
            for df in (cleaned_df, training_df)
        )
    )


def test_forecast_handles_edge_case_series(spark):
    summer = [10, 10, 10, 20, 40, 80, 80, 40, 20, 10, 10, 10]
    cleaned_df = create_seasonal_crossings_df(
        spark,
        summer=summer,
        zero=[0] * 12,
        negative=[-5] * 12,
        half=[7] * 6,
        short=[1] * 4,
    )
    forecasts = defaultdict(list)
    for row in (
        forecast_port_traffic(cleaned_df, date(2025, 1, 1)).orderBy("month").collect()
    ):
        forecasts[row.port_name].append(row.forecast)
    assert forecasts.pop("summer") == pytest.approx(summer, rel=0.2)
    assert forecasts == {"zero": [0] * 12, "negative": [0] * 12, "half": [7] * 12}


def test_season_clusters_are_compact_and_deterministic(spark, sample_dir):
    profiles = {}
    for key, totals in load_time_series(sample_dir).items():
        by_month = [
            [total for month, total in totals.items() if month.month == n]
            for n in range(1, 13)
        ]
        if (
            len(totals) >= 36
            and all(by_month)
            and (means := np.array([np.mean(t) for t in by_month])).mean() > 0
        ):
            profiles[(*key, len(totals))] = means / means.mean()
    rows = crossings.cluster_port_seasons(spark, sample_dir).collect()
    assert_same_rows([row[:4] for row in rows], profiles)

    def compute_inertia(members) -> float:
        points = np.array([profiles[row[:4]] for row in members])
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert {row.cluster for row in rows} == {0, 1, 2, 3}
    assert sum(
        compute_inertia([row for row in rows if row.cluster == n]) for n in range(4)
    ) <= 0.7 * compute_inertia(rows)
    repartitioned_df = clean_crossings(
        read_raw_table(spark, sample_dir, "crossings_raw")
    ).repartition(5)
    assert_same_rows(cluster_port_seasons(repartitioned_df), rows)


@pytest.mark.parametrize(
    ("patterns", "expected"),
    [
        ({"zero": [0] * 12, "half": [1] * 11}, {}),
        ({"flat": [3] * 12}, {"flat": 0}),
        (
            {"flat": [3] * 12, "tall": [300] * 12, "peak": [1] * 11 + [50]},
            {"flat": 0, "tall": 0, "peak": 1},
        ),
    ],
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, patterns, expected
):
    clusters_df = cluster_port_seasons(create_seasonal_crossings_df(spark, **patterns))
    assert dict(clusters_df.select("port_name", "cluster").collect()) == expected


@on_all_tables
def test_open_access_is_scored_for_all_holdout_and_unlabelled_works(spark, data_dir):
    rows = works.predict_open_access(spark, data_dir).collect()
    expected = query_current_works(
        data_dir,
        "work_id, is_open_access",
        f"{HOLDOUT_FILTER} OR is_open_access IS NULL",
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_open_access_scores_meet_auc_threshold_without_label_leakage(spark, sample_dir):
    rows = works.predict_open_access(spark, sample_dir).collect()
    positive_scores, negative_scores = (
        np.array([r.probability for r in rows if r.is_open_access is label])
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2 >= 0.68

    raw_df = read_raw_table(spark, sample_dir, "works_raw")
    masked_df = raw_df.withColumn(
        "open_access", when(~expr(HOLDOUT_FILTER), col("open_access"))
    ).repartition(3)
    masked_predictions_df = predict_open_access(masked_df, TRAINING_CUTOFF).drop(
        "is_open_access"
    )
    assert_same_rows(
        masked_predictions_df, [(row.work_id, row.probability) for row in rows]
    )


@on_all_tables
def test_citations_are_predicted_for_all_holdout_works(spark, data_dir):
    rows = works.predict_citations(spark, data_dir).collect()
    expected = query_current_works(
        data_dir,
        "work_id, if(cited_by_count >= 0, cited_by_count, NULL)",
        HOLDOUT_FILTER,
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.predicted < math.inf for row in rows)


def test_citation_predictions_beat_mean_baseline_without_label_leakage(
    spark, sample_dir
):
    rows = works.predict_citations(spark, sample_dir).collect()
    [(training_mean,)] = query_current_works(
        sample_dir,
        "avg(ln(1.0 + cited_by_count))",
        f"NOT {HOLDOUT_FILTER} AND cited_by_count >= 0",
    )
    actual, predicted = np.log1p(
        [row[1:] for row in rows if row.cited_by_count is not None]
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.92 * np.linalg.norm(
        training_mean - actual
    )

    raw_df = read_raw_table(spark, sample_dir, "works_raw")
    masked_df = raw_df.withColumn(
        "cited_by_count", when(~expr(HOLDOUT_FILTER), col("cited_by_count"))
    ).repartition(3)
    masked_predictions_df = predict_citations(masked_df, TRAINING_CUTOFF).drop(
        "cited_by_count"
    )
    assert_same_rows(
        masked_predictions_df, [(row.work_id, row.predicted) for row in rows]
    )


@on_all_tables
def test_holdout_and_unlabelled_works_are_tagged_with_training_concepts(
    spark, data_dir
):
    label_expr = "concepts[1].display_name"
    rows = works.tag_work_concepts(spark, data_dir).collect()
    expected = query_current_works(
        data_dir, f"work_id, {label_expr}", f"{HOLDOUT_FILTER} OR {label_expr} IS NULL"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2:] for row in rows} <= set(
        query_current_works(
            data_dir, label_expr, f"NOT {HOLDOUT_FILTER} AND {label_expr} IS NOT NULL"
        )
    )


def test_concept_tagging_meets_accuracy_threshold(spark, sample_dir):
    rows = (
        works.tag_work_concepts(spark, sample_dir)
        .filter("concept IS NOT NULL")
        .collect()
    )
    assert statistics.mean(row.concept == row.predicted_concept for row in rows) >= 0.65


@pytest.mark.parametrize(
    ("training_works", "answers"), [(0, [0.5, 0.0, None]), (1, [1.0, 8.0, "Tides"])]
)
def test_predictions_with_empty_or_single_row_training_set(
    spark, training_works, answers
):
    training_record = make_feed_record(
        "old",
        open_access={"is_oa": True},
        cited_by_count=8,
        concepts=[{"display_name": "Tides"}],
    )
    raw_df = create_raw_df(
        spark,
        "works_raw",
        [training_record] * training_works
        + [make_feed_record("new", title="", publication_date="2026-03-01")],
    )
    models = (predict_open_access, predict_citations, tag_work_concepts)
    assert [model(raw_df, TRAINING_CUTOFF).first()[2] for model in models] == answers


def test_name_variants_and_initials_are_resolved_only_with_evidence(spark):
    author_lists = [
        [make_authorship("Jané Doe", "North College"), make_authorship("JANE  DOE")],
        [make_authorship("Jané Doe")],
        [make_authorship("Doe, Jane")],
        [make_authorship("John Doe", "South College")],
        [make_authorship("Doe, J.", "North College")],
        [make_authorship("Ada Roe"), make_authorship("Max Poe")],
        [make_authorship("A. Roe"), make_authorship("Max Poe")],
        [make_authorship("M. Poe", "Elsewhere")],
        [make_authorship("Kim Lee", "Lab"), make_authorship("ヂル")],
        [make_authorship("Kai Lee", "Lab"), make_authorship("チル")],
        [
            make_authorship("K. Lee", "Lab"),
            make_authorship("?"),
            make_authorship(""),
            None,
        ],
    ]
    raw_df = create_raw_df(
        spark,
        "works_raw",
        [
            make_feed_record(f"W{n}", authorships=authors)
            for n, authors in enumerate(author_lists)
        ],
    )
    rows = {row.author_name: row for row in resolve_author_names(raw_df).collect()}
    assert {
        name: (row.person, row.matched_by)
        for name, row in rows.items()
        if row.person != name
    } == {
        "JANE  DOE": ("Jané Doe", "spelling"),
        "Doe, Jane": ("Jané Doe", "spelling"),
        "Doe, J.": ("Jané Doe", "evidence"),
        "A. Roe": ("Ada Roe", "evidence"),
    }
    assert (
        rows["Jané Doe"].works,
        rows["Jané Doe"].spellings,
        rows["Jané Doe"].person_works,
    ) == (2, 4, 4)


def test_shared_coauthor_in_long_list_matches_names_but_same_work_prevents_match(spark):
    def make_coauthors(prefix: str) -> list[str]:
        return [
            *(f"{prefix}{n}" for n in range(70)),
            "Max Poe",
            *(f"{prefix}{n}" for n in range(70, 140)),
        ]

    author_lists = [
        ["Ada Roe", *make_coauthors("x")],
        ["A. Roe", *make_coauthors("y")],
        ["Al Roe", "z"],
        ["Kim Lee", "K. Lee", "z"],
    ]
    raw_df = create_raw_df(
        spark,
        "works_raw",
        [make_feed_record(f"W{n}", authors) for n, authors in enumerate(author_lists)],
    )
    merged_df = (
        resolve_author_names(raw_df)
        .filter("person <> author_name")
        .select("author_name", "person")
    )
    assert merged_df.collect() == [("A. Roe", "Ada Roe")]


@on_all_tables
def test_every_author_is_resolved_once(spark, data_dir):
    rows = works.resolve_author_names(spark, data_dir).collect()
    work_counts_sql = f"SELECT author_name, count(*) FROM ({load_expected_sql('work_authors')}) GROUP BY ALL"
    assert_same_rows(
        [(row.author_name, row.works) for row in rows],
        connect_duckdb(data_dir).sql(work_counts_sql).fetchall(),
    )
    canonical_names = {row.author_name: row.person for row in rows}
    assert all(canonical_names[name] == name for name in canonical_names.values())


def test_abbreviated_name_resolution_meets_recall_threshold(spark, sample_dir):
    records = read_raw_table(spark, sample_dir, "works_raw").toArrow().to_pylist()
    full_names = defaultdict(set)
    for record in records:
        first_author = ((record["authorships"] or [None])[0] or {}).get("author") or {}
        words = (first_author.get("display_name") or "").split(" ")
        if (
            (record["id"] or "").endswith("7")
            and len(words) == 2
            and all(w.isalpha() and w.istitle() for w in words)
        ):
            first_author["display_name"] = f"{words[0][0]}. {words[1]}"
            full_names[first_author["display_name"]].add(" ".join(words))

    canonical_names = dict(
        resolve_author_names(create_raw_df(spark, "works_raw", records))
        .select("author_name", "person")
        .collect()
    )
    pairs = [
        (short, full)
        for short in full_names
        for full in full_names[short]
        if {short, full} <= canonical_names.keys()
    ]
    matches = [canonical_names[short] == canonical_names[full] for short, full in pairs]
    assert len(matches) > 50 and statistics.mean(matches) >= 0.9


def test_rare_features_affect_predictions_with_large_vocabulary(spark):
    def make_labelled_record(
        work_id: str, features: list[str], is_positive: bool, **fields
    ) -> dict:
        labels = {
            "open_access": {"is_oa": is_positive},
            "cited_by_count": 1000 * is_positive,
        }
        return make_feed_record(
            work_id,
            title=" ".join(features),
            authorships=[make_authorship("Ana", *features)],
            **labels,
            **fields,
        )

    negatives = [
        make_labelled_record(
            f"usual{n}", [f"common{n % 100}x{k}" for k in range(30)], False
        )
        for n in range(2000)
    ]
    positives = [make_labelled_record(f"special{n}", ["rare"], True) for n in range(15)]
    holdout = [
        make_labelled_record(name, [name], False, publication_date="2026-03-01")
        for name in ("rare", "unseen")
    ]
    raw_df = create_raw_df(spark, "works_raw", negatives + positives + holdout)
    for model in (predict_open_access, predict_citations):
        scores = {row[0]: row[2] for row in model(raw_df, TRAINING_CUTOFF).collect()}
        assert scores["rare"] > 1.5 * scores["unseen"]

    concept = (
        when(col("open_access.is_oa"), "Tides").otherwise("Winds").alias("display_name")
    )
    tagged_df = tag_work_concepts(
        raw_df.withColumn("concepts", array(struct(concept))), TRAINING_CUTOFF
    )
    assert dict(tagged_df.drop("concept").collect()) == {
        "rare": "Tides",
        "unseen": "Winds",
    }


def test_centroids_are_independent_of_partition_count(spark):
    point = array(*(F.hash("id", lit(axis)) / 2**31 for axis in range(3)))
    partitioned_dfs = (
        spark.range(0, 600, numPartitions=count).withColumn("point", point)
        for count in (1, 7)
    )
    assert np.array_equal(
        *(
            fit_centroids(df, ["id"], k=4, starts=2, tolerance=0.02)
            for df in partitioned_dfs
        )
    )
