import json
import time
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tarnhouse.operators.cleaning import clean_works
from tarnhouse.plans.etl import rebuild_works
from tarnhouse.plans.lake import WORKS_TABLE, Lake
from tarnhouse.queries import streams
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.runtime.session import session_settings
from tarnhouse.schemas import FETCHED_WORK_SCHEMA, WORK_SCHEMA
from tarnhouse.sources.json_lines import read_json_tree, stream_json_tree
from tarnhouse.sources.raw_tables import read_raw_table, stream_raw_table
from tarnhouse.streaming import buffering, jobs, landing, works
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    BASE_TIMESTAMP,
    deliver,
    make_feed_record,
    make_api_page,
    make_work,
    write_file,
)
from tests.support import assert_matches_sql, assert_same_rows, disk_traffic


def delete_last_commit(checkpoint_root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch, forcing it to be replayed."""
    last_commit = max(
        checkpoint_root.glob("**/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_land_works, "works_raw"),
        (streams.stream_dedupe_works, "works_raw"),
        (streams.stream_latest_works, "works_raw"),
        (streams.stream_arrival_windows, "works_raw"),
        (streams.stream_top_cited, "works_raw"),
        (streams.stream_ingest_pages, "api_pages"),
        (streams.stream_clean_crossings, "crossings_raw"),
        (streams.stream_crossings_summary, "crossings_raw"),
    ],
)
def test_stream_matches_batch_result_across_restarts_and_crash(
    spark, tmp_path, job, table
):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    rows = generate_edge_case_tables()[table]
    for batch_index in range(3):
        deliver(raw_dir, table, rows[batch_index::3])
        assert_matches_sql(
            job(spark, str(raw_dir), str(lake_dir)),
            load_expected_sql(job.__name__),
            str(raw_dir),
        )
        if batch_index == 1:
            delete_last_commit(lake_dir)


def test_landing_preserves_all_fields(spark, awkward_dir, tmp_path):
    feed_df = stream_raw_table(spark, awkward_dir, "works_raw", bytes_per_batch=1)
    query = landing.land_works(
        feed_df, str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    landed_df = landing.read_landed_works(spark, str(tmp_path / "landed")).drop(
        "ingest_date"
    )
    assert_same_rows(landed_df, read_raw_table(spark, awkward_dir, "works_raw"))


def test_streaming_cleaner_reads_only_new_files_and_matches_full_rebuild(
    spark, tmp_path
):
    source_dir = str(tmp_path / "tree")
    target_dir = str(tmp_path / "cleaned")
    for index, name in enumerate(["2026/01/02/03/a.json", "2026/01/b.json", "c.json"]):
        # The second line is synthetic, deliberately truncated JSON.
        write_file(
            tmp_path / "tree" / name,
            json.dumps(make_work(f"W{index}", ["Ana"])),
            '{"id": "W',
            json.dumps(make_work()),
        )
        query = works.clean_works(
            stream_json_tree(spark, source_dir, WORK_SCHEMA),
            target_dir,
            str(tmp_path / "checkpoint"),
        )
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 3
        delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(
        spark.read.parquet(target_dir),
        clean_works(read_json_tree(spark, source_dir, WORK_SCHEMA)),
    )
    assert spark.read.parquet(target_dir).count() == 6


@pytest.mark.parametrize(
    "land", [jobs.LAND_WORKS, jobs.BUFFER_WORKS], ids=lambda job: job.name
)
def test_feed_reaches_warehouse_exactly_once_after_crash(spark, tmp_path, land):
    lake = Lake(spark, str(tmp_path))
    rows = generate_edge_case_tables()["works_raw"]
    for batch_index in range(2):
        deliver(tmp_path / "raw", "works_raw", rows[batch_index::2])
        jobs.feed_to_warehouse(lake, land=land)
        for stage in (land, jobs.CLEAN_WORKS):
            delete_last_commit(tmp_path / "streams" / stage.name)
        assert_matches_sql(
            lake.warehouse().table(WORKS_TABLE),
            load_expected_sql("clean_works"),
            lake.raw_tables,
        )
    assert_matches_sql(
        rebuild_works(lake).table.read(),
        load_expected_sql("clean_works"),
        lake.raw_tables,
    )
    with pytest.raises(FileExistsError):
        (jobs.LAND_WORKS if land is jobs.BUFFER_WORKS else jobs.BUFFER_WORKS).start(
            lake
        )


def records_landed(spark, root: Path) -> set[int]:
    result_df = streams.stream_feed_to_warehouse(spark, str(root / "raw"), str(root))
    return {row.records_landed for row in result_df.collect()}


def test_initial_load_counts_landed_records_without_rescanning(spark, tmp_path):
    rows = [
        make_feed_record(),
        make_feed_record(None),
        make_feed_record(title=None),
        make_feed_record(title=""),
        make_feed_record(title="Two\nlines", publication_date=None),
    ]
    deliver(tmp_path / "raw", "works_raw", rows * 2)
    # The last line is synthetic, deliberately truncated JSON.
    write_file(
        tmp_path / "raw" / "works" / "a.json", json.dumps(make_work()), "", '{"id": "W'
    )
    with disk_traffic(spark) as io_metrics:
        result_df = streams.stream_feed_to_warehouse(
            spark, str(tmp_path / "raw"), str(tmp_path)
        )
    assert [row.records_landed for row in result_df.collect()] == [13] * 7
    assert io_metrics["rows_read"] == 3


def test_landed_records_are_counted_once_across_replays_and_restarts(spark, tmp_path):
    for expected_total in (2, 4, 6):
        deliver(
            tmp_path / "raw",
            "works_raw",
            [make_feed_record(), make_feed_record(title=None)],
        )
        assert records_landed(spark, tmp_path) == {expected_total}
        if expected_total == 2:
            for stage in (jobs.LAND_WORKS, jobs.CLEAN_WORKS):
                delete_last_commit(tmp_path / "streams" / stage.name)
    assert records_landed(spark, tmp_path) == {6}


@pytest.mark.parametrize("reports_kept", ["2", "100"])
def test_landed_records_are_counted_over_all_batches(
    spark, tmp_path, monkeypatch, reports_kept
):
    monkeypatch.setattr(
        jobs, "stream_json_tree", partial(stream_json_tree, bytes_per_batch=1)
    )
    deliver(
        tmp_path / "raw",
        "works_raw",
        [make_feed_record(minute=day * 24 * 60) for day in range(4)],
    )
    with session_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": reports_kept}
    ):
        assert records_landed(spark, tmp_path) == {4}


@pytest.mark.parametrize(
    ("horizon", "passed"), [(None, 1), ("31 days", 1), ("1 millisecond", 2)]
)
def test_deduplication_horizon_evicts_old_state_without_dropping_late_records(
    spark, tmp_path, horizon, passed
):
    target_dir = str(tmp_path / "distinct")
    for work_id, day in [("W1", 100), ("W2", 200), ("W3", 201), ("W4", 0), ("W1", 202)]:
        deliver(
            tmp_path, "works_raw", [make_feed_record(work_id, minute=day * 24 * 60)] * 2
        )
        feed_df = stream_raw_table(spark, str(tmp_path), "works_raw")
        works.dedupe_works(
            feed_df, target_dir, str(tmp_path / "checkpoint"), horizon=horizon
        ).awaitTermination()
    counts_df = spark.read.parquet(target_dir).groupBy("work_id").count()
    assert_same_rows(counts_df, [("W1", passed), ("W2", 1), ("W3", 1), ("W4", 1)])


def test_buffered_files_contain_all_records_within_size_and_time_limits(
    spark, data_dir, tmp_path
):
    files = streams.stream_buffer_flush(spark, data_dir, str(tmp_path)).collect()
    for file in files:
        assert file.byte_count <= buffering.BUFFER_BYTES
        assert file.opened_at <= file.newest_ts < file.opened_at + timedelta(minutes=5)
    raw_df = read_raw_table(spark, data_dir, "works_raw")
    landed_df = spark.read.schema(FETCHED_WORK_SCHEMA).json(
        Lake(spark, str(tmp_path)).landed_feed
    )
    assert_same_rows(landed_df.select(*raw_df.columns), raw_df)
    assert sum(file.records for file in files) == raw_df.count()


def test_buffered_backlog_output_is_independent_of_input_file_count(spark, tmp_path):
    # Only two of the long records fit within max_bytes.
    rows = [make_feed_record(minute=minute) for minute in (0, 4.9, 1, 60)]
    rows += [
        make_feed_record(minute=minute, title="x" * 1400)
        for minute in (9.9, 5, 6, 7, 8)
    ]
    contents = []
    for n_files in (1, 4):
        root = tmp_path / str(n_files)
        for file_index in range(n_files):
            deliver(root, "works_raw", rows[file_index::n_files])
        feed_df = stream_raw_table(spark, str(root), "works_raw")
        target_dir = str(root / "landed")
        buffering.land_works_buffered(
            feed_df, target_dir, str(root / "checkpoint"), max_bytes=3000
        ).awaitTermination()
        contents.append(
            sorted(path.read_text() for path in (root / "landed").rglob("*.txt"))
        )
    assert contents[0] == contents[1]
    files = (
        buffering.describe_buffered_files(spark, target_dir)
        .orderBy("opened_at")
        .collect()
    )
    actual = [
        ((file.opened_at - BASE_TIMESTAMP).seconds // 60, file.records, file.closed_by)
        for file in files
    ]
    assert actual == [
        (0, 3, "time"),
        (5, 2, "size"),
        (7, 2, "size"),
        (9, 1, "time"),
        (60, 1, "end"),
    ]


def test_page_batch_reads_only_partitions_for_its_runs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    deliver(raw_dir, "api_pages", [make_api_page(1, 1, 2), make_api_page(5000, 1, 2)])
    streams.stream_ingest_pages(spark, str(raw_dir), str(lake_dir))
    [unrelated_file] = lake_dir.glob("**/folder=0/*.parquet")
    unrelated_file.write_text("Deliberately corrupted for the test.")
    deliver(raw_dir, "api_pages", [make_api_page(5000, 2, 0)])
    progress_df = streams.stream_ingest_pages(
        spark, str(raw_dir), str(lake_dir)
    ).select("run_id", "pages", "complete")
    assert_same_rows(progress_df, [(1, 1, False), (5000, 2, True)])


def test_live_buffer_flushes_immediately_on_size_and_on_timeout_after_restart(
    spark, tmp_path
):
    target_dir = str(tmp_path / "landed")

    def start_query():
        feed_df = stream_raw_table(spark, str(tmp_path), "works_raw")
        checkpoint_dir = str(tmp_path / "checkpoint")
        return buffering.land_works_buffered(
            feed_df,
            target_dir,
            checkpoint_dir,
            "1 second",
            max_seconds=20,
            max_bytes=3000,
        )

    def await_records_and_stop(query, min_records: int) -> Counter:
        deadline = time.monotonic() + 90
        try:
            while time.monotonic() < deadline:
                files = buffering.describe_buffered_files(spark, target_dir).collect()
                if sum(file.records for file in files) >= min_records:
                    return Counter((file.closed_by, file.records) for file in files)
                time.sleep(0.5)
            raise TimeoutError(query.status)
        finally:
            query.stop()

    # Only two of the long records fit within max_bytes.
    deliver(
        tmp_path, "works_raw", [make_feed_record(title="x" * 1400) for _ in range(5)]
    )
    assert await_records_and_stop(start_query(), 4) == {("size", 2): 2}
    deliver(tmp_path, "works_raw", [make_feed_record()])
    assert await_records_and_stop(start_query(), 6) == {("size", 2): 2, ("time", 2): 1}
