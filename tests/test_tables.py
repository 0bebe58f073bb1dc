from datetime import timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when, year

from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.operators.relational import latest_per_key
from tarnhouse.plans.updates import LatestWorks, RevisedCrossings
from tarnhouse.queries import loading
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.scratch import materialize, release
from tarnhouse.sources import tables
from tarnhouse.sources.raw_tables import read_raw_table
from tarnhouse.sources.tables import Table
from tarnhouse.sources.updated_tables import KeyedTable, PartitionedTable
from tests.rows import BASE_TIMESTAMP, make_crossing, create_raw_df, write_file
from tests.support import assert_matches_sql, assert_same_rows, disk_traffic


def test_readers_see_only_last_successful_write_and_old_versions_are_removed(
    spark, tmp_path
):
    path = str(tmp_path / "table")

    def get_reader_row_counts() -> set[int]:
        spark_counts = (
            spark.read.parquet(path, recursiveFileLookup=recursive).count()
            for recursive in (False, True)
        )
        return {
            *spark_counts,
            *duckdb.sql(f"SELECT count(*) FROM '{tmp_path}/**/*.parquet'").fetchall()[
                0
            ],
        }

    for row_count in (1, 2, 3):
        Table(spark, path).replace(spark.range(row_count))
    with pytest.raises(PySparkException):
        failing_df = spark.range(1000).select(
            when(col("id") == 999, raise_error("lost")).otherwise(1)
        )
        Table(spark, path).replace(failing_df.coalesce(1))
    assert get_reader_row_counts() == {3}

    table = Table(spark, path)
    table.replace(table.read().union(spark.range(2)))
    assert get_reader_row_counts() == {5} and not table.superseded()


def test_replace_never_deletes_externally_written_files(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(1))
    write_file(tmp_path / "table" / "_notes.txt", "added by hand")
    table.replace(spark.range(2))
    monkeypatch.setattr(tables, "_WRITTEN", {})
    table.replace(spark.range(3))
    assert [
        spark.read.parquet(version_dir).count() for version_dir in table.superseded()
    ] == [1, 2]
    assert len(list(tmp_path.rglob("_notes.txt"))) == 1

    write_file(tmp_path / "uploads" / "a.csv", "raw")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path / "uploads")).replace(spark.range(1))


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PENDING_BATCHES", 2)
    table = KeyedTable(
        spark, str(tmp_path), lambda df: latest_per_key(df, ["id"], ["version"])
    )
    table.upsert(spark.range(50_000).withColumn("version", lit(0)))
    base_files = set(table.read().inputFiles())
    for version in (1, 4, 2, 3, 3):
        table.upsert(
            create_literal_dataframe(
                spark, [(7, version), (-version, version)], "id BIGINT, version INT"
            )
        )
        assert base_files < set(table.read().inputFiles())
        assert len(table.read().inputFiles()) <= len(base_files) + 2

    upserted_rows = [(7, 4), (-1, 1), (-2, 2), (-3, 3), (-4, 4)]
    assert_same_rows(table.read().filter("version > 0"), upserted_rows)
    assert len(list(tmp_path.glob("data-*"))) <= 4
    assert_same_rows(
        spark.read.parquet(table.location()).filter("version > 0"), upserted_rows
    )
    assert table.read().count() == 50_004


def test_revision_merge_rewrites_only_affected_partitions_and_is_order_independent(
    spark, tmp_path
):
    def create_revision_df(revision_id, offset_hours, value):
        crossing = make_crossing(date_text="March 2020", value_text=value, state=None)
        revision = {
            "revision_id": revision_id,
            "uploaded_at": BASE_TIMESTAMP + timedelta(hours=offset_hours),
            **crossing,
        }
        return create_raw_df(spark, "crossing_revisions", [revision])

    history = [
        make_crossing(state=None),
        make_crossing(state=None),
        make_crossing(),
        make_crossing(date_text="03/2019"),
    ]
    table = RevisedCrossings(spark, str(tmp_path))
    table.load(clean_crossings(create_raw_df(spark, "crossings_raw", history)))
    files_2019 = {file for file in table.read().inputFiles() if "year=2019" in file}

    for revision_df in (
        create_revision_df(1, 5, "newest"),
        create_revision_df(2, 1, "7"),
        create_revision_df(1, 5, "newest"),
    ):
        table.merge(revision_df)
    expected = [
        (2020, None, None, 1),
        (2020, "North", 10, None),
        (2019, "North", 10, None),
    ]
    assert_same_rows(
        table.read().select(year("date"), "state", "value", "revision_id"), expected
    )
    assert files_2019 < set(table.read().inputFiles())


def test_history_is_partitioned_by_year_without_shuffle_or_sort(spark, tmp_path):
    history = [make_crossing(date_text=f"03/{2018 + n % 3}") for n in range(300)]
    table = RevisedCrossings(spark, str(tmp_path))
    with disk_traffic(spark) as io_metrics:
        table.load(
            clean_crossings(create_raw_df(spark, "crossings_raw", history).coalesce(1))
        )
    assert io_metrics["bytes"] and (
        io_metrics["shuffled_rows"],
        io_metrics["task_memory"],
    ) == (0, 0)
    partition_dirs = sorted(
        Path(file).parent.name for file in table.read().inputFiles()
    )
    assert partition_dirs == ["year=2018", "year=2019", "year=2020"]


@pytest.mark.parametrize("years", [0, 3, 70])
def test_merge_handles_nulls_and_duplicates_regardless_of_years_per_task(
    spark, tmp_path, years
):
    variants = [
        {},
        {"state": None, "measure": None},
        {"value_text": "many"},
        {"port_name": None},
    ]
    history = [
        make_crossing(date_text=f"03/{2020 - age}", **overrides)
        for overrides in variants
        for age in range(years)
    ] * 2
    revision = {
        "revision_id": 1,
        "uploaded_at": BASE_TIMESTAMP,
        **make_crossing(value_text="7", state=None, measure=None),
    }
    table = RevisedCrossings(spark, str(tmp_path))
    table.load(
        clean_crossings(create_raw_df(spark, "crossings_raw", history).coalesce(1))
    )
    table.merge(create_raw_df(spark, "crossing_revisions", [revision] * 2))

    unchanged_rows = [
        (2020 - age, "North", value, None)
        for age in range(years)
        for value in (10, None)
    ]
    unchanged_rows += [(2020 - age, None, 10, None) for age in range(1, years)]
    merged_df = table.read().select(year("date"), "state", "value", "revision_id")
    assert_same_rows(merged_df, [(2020, None, 7, 1), *unchanged_rows, *unchanged_rows])


def test_latest_works_do_not_depend_on_batch_order_or_replays(
    spark, awkward_dir, tmp_path
):
    raw_df = read_raw_table(spark, awkward_dir, "works_raw")
    table = LatestWorks(spark, str(tmp_path))
    for batch_index in (2, 0, 2, 1, 0):
        table.merge(raw_df.filter(pmod(F.hash("record_id"), lit(3)) == batch_index))
    assert_matches_sql(
        table.read(), load_expected_sql("upsert_latest_works"), awkward_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.clean_crossings,
        loading.clean_works,
        loading.merge_crossing_revisions,
        loading.update_summary_from_revisions,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)),
        load_expected_sql(job.__name__),
        awkward_dir,
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_release_deletes_files_only_for_original_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    file = Path.from_uri(materialized_df.inputFiles()[0])
    release(materialized_df.select("id"), spark.read.parquet(str(file.parent)))
    assert file.exists()
    release(materialized_df)
    assert not file.parent.exists()
