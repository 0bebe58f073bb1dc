"""Tests for source mixing by Poisson resampling: the inverse CDF, source proportions and shuffle order."""

import math
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql.functions import col, lit, when

from tarnhouse.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tarnhouse.runtime.literals import create_literal_dataframe
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows


def _poisson_quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for value in count():
        cdf += (
            math.exp(value * math.log(mean) - mean - math.lgamma(value + 1))
            if mean
            else 1.0
        )
        if cdf >= probability:
            return value


def _create_skewed_df(spark):
    source = when(col("id") < 9000, "web").when(col("id") < 10_000, "books")
    return spark.range(10_040).withColumns(
        {"doc_id": col("id"), "text": lit("0123456789"), "source": source}
    )


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product(
            (1e-9, 0.01, 0.37, 0.5, 0.99, 1 - 1e-8),
            (0.0, 0.001, 1.0, 7.5, 120.0, 5000.0),
        )
    )
    cases_df = create_literal_dataframe(spark, cases, "p DOUBLE, mean DOUBLE")
    quantiles_df = cases_df.select("*", poisson_quantile(col("p"), col("mean")))
    assert_same_rows(
        quantiles_df, [(*case, _poisson_quantile(*case)) for case in cases]
    )


def test_mix_matches_source_weights_with_poisson_counts_in_shuffled_order(spark):
    mixed_rows = mix_sources(
        _create_skewed_df(spark), {"web": 3, "books": 1, "absent": 5}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == {
        "web": pytest.approx(15_060, rel=0.04),
        "books": pytest.approx(5020, rel=0.06),
    }

    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "web")
    assert 1 - len(copy_counts) / 9000 == pytest.approx(
        math.exp(-15_060 / 9000), abs=0.02
    )
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.source == "books" for row in mixed_rows[:2000]) == pytest.approx(
        500, rel=0.2
    )


def test_temperature_upsamples_small_sources_including_null_source(spark):
    sqrt_sizes = {"web": 300, "books": 100, None: 20}
    expected = [
        (source, sqrt_size**2, sqrt_size / 420, 100_400 / 420 / sqrt_size)
        for source, sqrt_size in sqrt_sizes.items()
    ]
    assert_same_rows(compute_sampling_rates(_create_skewed_df(spark)), expected)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = _create_skewed_df(spark).filter("doc_id % 10 = 0")
    mixed_rows = mix_sources(docs_df).collect()
    assert (
        mixed_rows
        == mix_sources(docs_df.repartition(5)).collect()
        != mix_sources(docs_df, seed=1).collect()
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = documents(
        spark, make_edge_case_rows(), "source", "draw", "copies", "rate"
    )
    mixed_df = mix_sources(docs_df, epochs=30)
    assert mixed_df.columns == [
        *docs_df.columns[:-1],
        "target_share",
        "rate",
        "copy",
        "shuffle_key",
    ]
    assert set(
        mixed_df.select("doc_id", "text", "draw", "rate").distinct().collect()
    ) == {(*row, "extra", 30.0) for row in make_edge_case_rows()}
    assert (
        mix_sources(docs_df.limit(0)).count()
        == mix_sources(docs_df.filter("text = ''")).count()
        == 0
    )
