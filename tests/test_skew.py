"""Skew handling spreads hot keys across tasks and returns the same results as the default code paths."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from tarnhouse.graph.teams import join_team_rosters
from tarnhouse.models.author_identity import resolve_author_names
from tarnhouse.operators import skew
from tarnhouse.operators.relational import join_null_safe
from tarnhouse.operators.stretches import number_islands, number_islands_in_blocks
from tarnhouse.plans import updates
from tarnhouse.queries import works
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.queries.listing import all_queries
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings
from tarnhouse.sources import csv_uploads
from tests.brute_networks import compute_pagerank, load_teams
from tests.rows import make_feed_record, create_raw_df, write_file
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    compute_largest_task_share,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by lowering the hot key threshold and disabling broadcasts and partition coalescing."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 5)
    monkeypatch.setattr(updates, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null, and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 900, numPartitions=30).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_literal_dataframe(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (-1, "e")],
        "key BIGINT, name STRING",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        skew.join_skewed(skewed, lookup, ["key"], how),
        join_null_safe(skewed, lookup, ["key"], how),
    )


def test_salted_join_spreads_hot_key_across_tasks(skewed, lookup):
    joined_df = skew.join_skewed(skewed, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = [
        row_count
        for _, row_count in joined_df.filter("name = 'a'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 300 and max(rows_per_task) <= 100


def test_split_isolates_only_hot_keys(skewed):
    regular_df, hot_df = skew.HotKeys.of(skewed, "key").split(skewed)
    assert regular_df.count() == 300
    assert_same_rows(hot_df.groupBy("key").count(), [(0, 300), (None, 300)])


def test_deduplicates_within_each_partition(skewed):
    latest_per_partition_df = skewed.groupBy(floor(col("id") / 30), "key").agg(
        F.max("id").alias("id")
    )
    assert_same_rows(
        skew.deduplicate_within_batches(skewed, "key", "id"),
        latest_per_partition_df.select("id", "key"),
    )


def test_islands_continue_across_block_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), time, rng.choice([1, 1, 1, 1, 1, 2, None]))
        for time in range(400)
    ]
    rows += [("c", time, None) for time in range(200)]
    history_df = create_literal_dataframe(
        spark, rows, "key STRING, time INT, value INT"
    )
    args = (history_df, ["key"], ["time"], ["value"])
    assert_same_rows(number_islands_in_blocks(*args), number_islands(*args))


@pytest.mark.parametrize(
    "name",
    [
        "infer_csv_schemas",
        "ingest_run_summary",
        "ingest_works",
        "feed_lateness",
        "latest_run_per_source",
        "merge_crossing_revisions",
        "revision_audit",
        "stream_ingest_pages",
        "top_ports_per_year",
        "work_change_history",
    ],
)
def test_queries_with_skew_handling_match_expected_sql(spark, awkward_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), load_expected_sql(name), awkward_dir
    )


def test_pagerank_with_hub_nodes_matches_reference(spark, awkward_dir):
    scores = dict(
        works.institution_influence(spark, awkward_dir).drop("partners").collect()
    )
    assert scores == pytest.approx(
        compute_pagerank(load_teams(awkward_dir, "institution_name")), rel=0.001
    )


def test_header_join_spreads_large_upload_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_uploads, "BYTES_PER_STRETCH", 500)
    write_file(tmp_path / "huge.csv", "a,b", *(f"a{n},b{n}" for n in range(2000)))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        uploads_df = csv_uploads.read_uploads(spark, str(tmp_path))
        assert (
            uploads_df.count() == 2000 and compute_largest_task_share(uploads_df) < 0.4
        )


def test_roster_join_spreads_large_team_across_tasks(spark):
    members_df = spark.range(2000).selectExpr("0 AS team", "id AS seat_no")
    rosters_df = spark.range(50).selectExpr("0 AS team", "2000 AS size", "id AS home")
    joined_df = join_team_rosters(members_df, rosters_df)
    assert joined_df.count() == 100_000 and compute_largest_task_share(joined_df) < 0.4


def test_salted_joins_resolve_author_listed_on_every_work(spark):
    rows = [
        make_feed_record(
            f"W{n}", ["Jane Doe" if n % 9 else "J. Doe", f"Colleague{n % 7} Roe"]
        )
        for n in range(90)
    ]
    resolved_df = resolve_author_names(create_raw_df(spark, "works_raw", rows)).filter(
        "person = 'Jane Doe'"
    )
    actual_df = resolved_df.select("author_name", "works", "person_works")
    assert_same_rows(actual_df, [("Jane Doe", 80, 90), ("J. Doe", 10, 90)])
