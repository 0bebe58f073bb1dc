import json

import pytest

from tarnhouse.cli import main
from tarnhouse.sources.exports import list_completed_exports
from tarnhouse.sources.run_log import RunLog
from tarnhouse.sources.tables import Table
from tests.rows import make_work, write_file


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tarnhouse.cli.build_session", lambda: spark)


@pytest.fixture
def tree(tmp_path) -> str:
    # The second line is synthetic, deliberately truncated JSON.
    write_file(
        tmp_path / "tree" / "2026" / "01" / "02" / "a.json",
        json.dumps(make_work()),
        '{"id": "W',
    )
    return str(tmp_path / "tree")


def test_refresh_query_export_and_failure_reporting(lake, capsys):
    assert main(["refresh", lake.root]) == 0
    assert (
        main(
            [
                "sql",
                lake.root,
                "SELECT sum(value) AS all_crossings FROM border_crossing",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                "busiest_ports",
                lake.raw_tables,
                "--export",
                lake.path("results", "ports"),
            ]
        )
        == 0
    )
    assert main(["refresh", lake.path("nowhere")]) == 1

    captured = capsys.readouterr()
    assert "Ingested 3 works" in captured.out and "|15 " in captured.out
    assert "stage 'border-clean'" in captured.err
    assert len(list_completed_exports(lake.spark, lake.path("results", "ports"))) == 1


def test_status_lists_tables_and_superseded_data_from_previous_application(
    lake, capsys, monkeypatch
):
    for _ in range(2):
        monkeypatch.setattr("tarnhouse.sources.tables._WRITTEN", {})
        assert (
            main(
                [
                    "clean-crossings",
                    lake.uploads,
                    lake.path("cleaned", "border_crossing"),
                    lake.run_log.path,
                ]
            )
            == 0
        )
    assert main(["status", lake.root]) == 0
    stdout = capsys.readouterr().out
    assert "|border_crossing|" in stdout and stdout.count("Superseded: ") == 1


def test_clean_works_quarantines_lines_even_when_min_kept_check_fails(
    spark, tree, tmp_path, capsys
):
    target_path, log_path, quarantine_path = (
        str(tmp_path / name) for name in ("works", "log", "quarantine")
    )
    assert (
        main(
            [
                "clean-works",
                tree,
                target_path,
                log_path,
                "--quarantine",
                quarantine_path,
                "--min-kept",
                "0.9",
            ]
        )
        == 1
    )
    assert "kept only 1 of 2 rows" in capsys.readouterr().err
    assert Table(spark, quarantine_path).read().select(
        "line_no", "reason"
    ).collect() == [(2, "malformed")]
    assert not Table(spark, target_path).exists()


def test_compact_and_infer_commands(lake, tree, capsys):
    assert main(["compact", tree, lake.path("compacted")]) == 0
    assert main(["infer", lake.path("compacted")]) == 0
    assert main(["infer", lake.uploads, "--format", "csv"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        part in stdout
        for part in ("2026-01-02|", "cited_by_count: bigint", "Value: int")
    )


def test_compact_log_writes_each_record_once_to_single_file(lake):
    log = lake.run_log
    compacted_log = RunLog(lake.spark, lake.path("run_log_compacted"))
    assert main(["compact-log", log.path, compacted_log.path]) == 1
    records = [
        log.record("works-clean", f"source-{i}", "SUCCESS", 1.0, 2, 1) for i in range(3)
    ]
    assert main(["compact-log", log.path, compacted_log.path]) == 0
    assert main(["compact-log", log.path, compacted_log.path]) == 1
    assert main(["compact-log", log.path, f"{log.path}/inside"]) == 1
    assert (
        sorted(compacted_log.read().collect())
        == sorted(log.read().collect())
        == records
    )
    assert len(compacted_log.read().inputFiles()) == 1


def test_follow_writes_streaming_summary(lake):
    assert main(["follow", lake.root, "live_summary"]) == 0
    assert lake.cleaned("live_summary").read().select(
        "measure", "total_crossings"
    ).collect() == [("Cars", 10)]


def test_reports_by_year_and_sql_with_source_column_names(lake, capsys):
    assert main(["refresh", lake.root, "--by-year"]) == 0
    assert main(["reports", lake.root, "--years", "2020", "2021"]) == 0
    assert (
        main(
            [
                "sql",
                lake.root,
                'SELECT max("Port Name") FROM border_crossing WHERE year = 2020',
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("/reports/2020-2021/") == 5 and "|Birch" in stdout


def test_feed_output_is_queryable_with_sql(lake, capsys):
    assert main(["feed", lake.root]) == 0
    assert main(["sql", lake.root, "SELECT title FROM works"]) == 0
    assert capsys.readouterr().out.count("|A title") == 1


def test_list_prints_query_names_and_descriptions(capsys):
    assert main(["list"]) == 0
    assert "yearly_crossings: Total crossings per year" in capsys.readouterr().out
