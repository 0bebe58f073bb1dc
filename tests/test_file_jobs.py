"""Test the jobs that read and write CSV and JSON files on disk. All corrupt lines are synthetic test data."""

import csv
import gzip
import json
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tarnhouse.operators.quarantine import find_rejected_work_lines
from tarnhouse.operators.schema_inference import infer_csv_schemas
from tarnhouse.plans.compaction import compact_landed_files
from tarnhouse.plans.etl import crossings_csv_etl, works_json_etl
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings
from tarnhouse.sources import exports
from tarnhouse.sources.csv_uploads import read_csv, read_uploads
from tarnhouse.sources.json_lines import read_json_tree, read_lines, read_numbered_lines
from tarnhouse.sources.run_log import RunLog
from tests.rows import create_raw_df, make_work, write_file
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def paths(tmp_path) -> list[str]:
    return [str(tmp_path / name) for name in ("raw", "cleaned", "log")]


def test_each_upload_is_parsed_with_its_own_header(spark, tmp_path, paths):
    raw_dir = tmp_path / "raw"
    reordered_header = "Value,Date,Port Name,Port Code"
    files = {
        "a.csv": [
            "Port Name,Date,Value,Point,Lane No.",
            '" The ""Gate"", East",03/2020,1,POINT (1 2),7,surplus',
        ],
        "b c+d%.csv": [
            "",
            reordered_header,
            "2,May 2020,Birch,x",
            "",
            reordered_header,
        ],
        "old/c.csv": [
            "﻿Date,Value,Port Name,Latitude\r",
            "03/2020,3.0,Cedar\r",
            '03/2020,"",Cedar,1\r',
        ],
        "d.csv": ["Port Name,Date,Value"],
    }
    for name, lines in files.items():
        write_file(raw_dir / name, *lines)
    original_contents = {path: path.read_bytes() for path in raw_dir.rglob("*.csv")}

    for _ in range(2):
        run = crossings_csv_etl(spark, *paths)
    expected = [
        (
            ' The "Gate", East',
            None,
            None,
            None,
            date(2020, 3, 1),
            None,
            1,
            None,
            None,
            "7",
        ),
        ("Birch", None, None, None, date(2020, 5, 1), None, 2, None, None, None),
        ("Cedar", None, None, None, date(2020, 3, 1), None, 3, None, None, None),
    ]
    assert_same_rows(run.table.read(), expected)
    assert run.cleaned_schema.names[-1] == "lane_no"
    assert all(
        path.endswith(".snappy.parquet") for path in run.table.read().inputFiles()
    )
    log_df = (
        RunLog(spark, paths[2])
        .read()
        .select("job_id", "records_processed", "records_cleaned", "status")
    )
    assert log_df.collect() == [("border-clean", 5, 3, "SUCCESS")] * 2
    assert {
        path: path.read_bytes() for path in raw_dir.rglob("*.csv")
    } == original_contents


def test_unknown_headers_get_unique_column_names(spark, tmp_path, paths):
    header = "Port Name,Date,Value ($),Value,#,Value Text,%,Lane,lane, Port  Name (alt.),port_name"
    write_file(
        tmp_path / "raw" / "a.csv",
        header,
        "Alder,03/2020,999,5,7,five,8,left,right,Aldor,other",
    )
    write_file(tmp_path / "raw" / "b.csv", "PORT_NAME, date ,value", "Birch,03/2020,6")
    cleaned_df = crossings_csv_etl(spark, *paths).table.read()
    assert_same_rows(
        cleaned_df.select("port_name", "value"), [("Alder", 5), ("Birch", 6)]
    )
    assert cleaned_df.filter("value = 5").select(
        cleaned_df.columns[9:]
    ).first().asDict() == {
        "value_2": "999",
        "column": "7",
        "value_text_2": "five",
        "column_2": "8",
        "lane": "left",
        "lane_2": "right",
        "port_name_alt": "Aldor",
        "port_name_2": "other",
    }


def test_header_detection_skips_blank_lines_and_rejects_data_rows(
    spark, tmp_path, paths
):
    lines = ["\t", " ", "Port Name,Date,Value", "Alder,03/2020,5"]
    write_file(tmp_path / "raw" / "a.csv", *lines)
    write_file(tmp_path / "raw" / "headless.csv", "Birch,03/2020,1", "Cedar,03/2020,2")
    (tmp_path / "raw" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    run = crossings_csv_etl(spark, *paths)
    assert (
        run.record.records_processed,
        run.record.records_cleaned,
        len(run.cleaned_schema),
    ) == (3, 2, 9)

    numbered_lines = [
        {"file_name": "a", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    inferred_df = infer_csv_schemas(
        create_raw_df(spark, "crossing_csv_lines", numbered_lines)
    ).select("column_name", "data_type")
    assert_same_rows(
        inferred_df, [("Port Name", "string"), ("Date", "string"), ("Value", "int")]
    )


def test_header_applies_to_all_splits_of_large_upload(spark, tmp_path):
    write_file(tmp_path / "big.csv", "B,A", *(f"b{n},a{n}" for n in range(200)))
    with session_settings(spark, SMALL_SPLIT_CONF):
        df = read_uploads(spark, str(tmp_path)).select("a", "b")
        assert_same_rows(df, [(f"a{n}", f"b{n}") for n in range(200)])


def test_readers_infer_schema_when_none_is_given(spark, tmp_path):
    write_file(tmp_path / "csv" / "a.csv", "Port Name,Value,Latitude", "Alder,3,1.5")
    write_file(
        tmp_path / "json" / "2026" / "01" / "a", '{"open_access": {"is_oa": true}}'
    )
    csv_df = read_csv(spark, str(tmp_path / "csv"))
    assert csv_df.dtypes == [
        ("Port Name", "string"),
        ("Value", "int"),
        ("Latitude", "double"),
    ]
    assert read_json_tree(spark, str(tmp_path / "json")).dtypes == [
        ("open_access", "struct<is_oa:boolean>")
    ]


def test_landed_files_are_cleaned_and_invalid_lines_quarantined(
    spark, awkward_dir, tmp_path, paths
):
    lines = (
        connect_duckdb(awkward_dir)
        .sql("FROM work_json_lines ORDER BY file_path, line_no")
        .fetchall()
    )
    for file_path, rows in groupby(lines, key=lambda row: row[0]):
        write_file(tmp_path / "raw" / file_path, *(row[2] for row in rows))

    run = works_json_etl(spark, *paths)
    assert_matches_sql(
        run.table.read(), load_expected_sql("clean_landed_works"), awkward_dir
    )
    rejected_df = find_rejected_work_lines(read_numbered_lines(spark, paths[0]))
    assert_matches_sql(
        rejected_df, load_expected_sql("quarantine_work_lines"), awkward_dir
    )
    assert (
        run.record.records_processed == run.record.records_cleaned + rejected_df.count()
    )
    assert run.preview().count() == 5
    assert (
        "authorships: array" in run.report() and "author_names: string" in run.report()
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    write_file(
        tmp_path / "a tree" / "x" / "a+b.json", *(f"line {n}" for n in range(1, 301))
    )
    with session_settings(spark, SMALL_SPLIT_CONF):
        lines_df = read_numbered_lines(spark, str(tmp_path / "a tree"))
        assert_same_rows(
            lines_df, [("x/a+b.json", n, f"line {n}") for n in range(1, 301)]
        )


def test_missing_source_is_logged_as_failure(spark, paths):
    with pytest.raises(AnalysisException):
        works_json_etl(spark, *paths)
    log_df = (
        RunLog(spark, paths[2])
        .read()
        .select("job_id", "source_file", "records_processed", "status")
    )
    assert log_df.collect() == [("works-clean", paths[0], None, "FAILED")]


def test_compaction_preserves_lines_and_splits_large_partition(spark, tmp_path):
    json_lines = [json.dumps(make_work(f"W{n}")) for n in range(300)]
    write_file(tmp_path / "raw" / "2026" / "01" / "02" / "03" / "a.json", *json_lines)
    write_file(
        tmp_path / "raw" / "2026" / "01" / "02" / "b.json",
        json_lines[0],
        "",
        "  ",
        "\t",
        "cut\roff",
    )
    write_file(tmp_path / "raw" / "stray.json", "null")

    lines_df = read_lines(spark, str(tmp_path / "raw"))
    report_df = compact_landed_files(
        lines_df, str(tmp_path / "out"), bytes_per_file=10_000
    )
    stats_by_date = {row.delivery_date: row for row in report_df.collect()}
    assert (
        stats_by_date[date(2026, 1, 2)].files_before,
        stats_by_date[None].files_after,
    ) == (2, 1)
    assert 2 <= stats_by_date[date(2026, 1, 2)].files_after <= 4
    output = b"".join(
        path.read_bytes()
        for path in (tmp_path / "out" / "delivery_date=2026-01-02").glob("part-*")
    )
    assert sorted(output.decode().split("\n")[:-1]) == sorted(
        [*json_lines, json_lines[0], "\t", "cut\roff"]
    )


def test_csv_export_preserves_row_order_values_and_previous_exports(spark, tmp_path):
    rows = [(" padded ", 1), ('a,"b"\\', 3), (None, 2), ("line\nbreak", 0)]
    sorted_df = create_literal_dataframe(spark, rows, "name STRING, total INT").orderBy(
        "total", ascending=False
    )
    export_dirs = [exports.export_csv(sorted_df, str(tmp_path)) for _ in range(2)]
    (tmp_path / "unfinished").mkdir()

    assert exports.list_completed_exports(spark, str(tmp_path)) == export_dirs
    [csv_path] = Path(export_dirs[0]).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        csv_rows = list(csv.reader(csv_file))
    assert csv_rows == [
        ["name", "total"],
        ['a,"b"\\', "3"],
        ["", "2"],
        [" padded ", "1"],
        ["line\nbreak", "0"],
    ]


def test_document_ids_depend_only_on_key_columns(spark, tmp_path):
    def export_keys_by_id(total: int) -> dict:
        keys = [("a", None), (None, "a"), ("a", ""), ("a", "null")]
        df = create_literal_dataframe(
            spark, [(*key, total) for key in keys], "x STRING, y STRING, total INT"
        )
        files = Path(exports.export_documents(df, ["x", "y"], str(tmp_path))).glob(
            "*.json"
        )
        records = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        return {
            record["document_id"]: (record["document"]["x"], record["document"]["y"])
            for record in records
        }

    assert export_keys_by_id(1) == export_keys_by_id(2)
    assert len(export_keys_by_id(1)) == 4
