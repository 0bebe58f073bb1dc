"""Check that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import array, coalesce, col, struct, when

from tarnhouse.operators import sketches
from tarnhouse.plans.lake import Lake
from tarnhouse.queries import crossings, works
from tarnhouse.queries.expected import load_expected_sql
from tests.support import connect_duckdb, on_all_tables

EXACT_DISTINCT_SQL = """
    SELECT ['day', 'month', NULL, 'all'][grouping(month, day) + 1], coalesce(day, month), count(*), count(DISTINCT id),
        list_unique(flatten(list([a.author.display_name FOR a IN authorships])))
    FROM (SELECT *, ingest_ts::DATE AS day, date_trunc('month', ingest_ts)::DATE AS month FROM works_raw)
    GROUP BY ROLLUP (month, day)
    HAVING count(*) > 0
"""

EXACT_MENTIONS_SQL = """
    SELECT post.display_name, count(*)
    FROM (SELECT unnest(flatten([a.institutions FOR a IN authorships])) AS post FROM works_raw)
    WHERE post.display_name IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(autouse=True)
def a_lane_per_task(monkeypatch):
    monkeypatch.setattr("tarnhouse.operators.sketches.TASKS_PER_LANE", 1)


def assert_frequent_item_estimates(rows, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {name for name, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.institution_name for row in rows
    }
    for name, estimate, mentions in rows:
        assert mentions == total
        assert (
            exact_counts[name] >= 0.0025 * total >= abs(estimate - exact_counts[name])
        )


@on_all_tables
def test_approx_distinct_works_and_authors_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(EXACT_DISTINCT_SQL).fetchall()
    }
    estimates = {
        row[:2]: row[2:]
        for row in works.approx_distinct_works(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (record_count, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == record_count
        assert list(estimates[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_stored_sketches_merge_over_arbitrary_date_range(spark, sample_dir, tmp_path):
    works.approx_distinct_works(spark, sample_dir, str(tmp_path))
    sketches_df = Lake(spark, str(tmp_path)).staged("daily_sketches").read()
    estimate = sketches.estimate_distinct_between(
        sketches_df, date(2025, 12, 20), date(2026, 2, 10)
    ).first()
    date_range_sql = (
        "FROM works_raw WHERE ingest_ts::DATE BETWEEN '2025-12-20' AND '2026-02-10'"
    )
    [(record_count, distinct_id_count)] = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT count(*), count(DISTINCT id) {date_range_sql}")
        .fetchall()
    )
    assert (estimate.records, estimate.approx_works) == (
        record_count,
        pytest.approx(distinct_id_count, rel=0.05),
    )


@on_all_tables
def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    sorted_values_sql = f"SELECT border, measure, list(value ORDER BY value) FROM ({load_expected_sql('clean_crossings')})"
    groups = connect_duckdb(data_dir).sql(
        f"{sorted_values_sql} WHERE value IS NOT NULL GROUP BY ALL"
    )
    values_by_group = {row[:2]: row[2] for row in groups.fetchall()}
    rows = crossings.approx_crossing_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in rows:
        values = values_by_group[row[:2]]
        rank_tolerance = 0.005 * len(values) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


@on_all_tables
def test_frequent_institutions(spark, data_dir):
    exact_counts = dict(connect_duckdb(data_dir).sql(EXACT_MENTIONS_SQL).fetchall())
    assert_frequent_item_estimates(
        works.approx_frequent_institutions(spark, data_dir).collect(), exact_counts
    )


def test_frequent_institutions_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    name = (
        when(bucket < 333, "hot")
        .when(bucket < 338, "just in")
        .when(bucket < 340, "just out")
    )
    institution = struct(coalesce(name, col("id").cast("string")).alias("display_name"))
    raw_df = spark.range(300_000).select(
        array(struct(array(institution).alias("institutions"))).alias("authorships")
    )
    exact_counts = {
        "hot": 99_900,
        "just in": 1_500,
        "just out": 600,
        **{str(n): 1 for n in range(300_000) if n % 1000 >= 340},
    }
    assert_frequent_item_estimates(
        sketches.frequent_institutions(raw_df).collect(), exact_counts
    )
