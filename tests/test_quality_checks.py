"""Tests for raw data quality checks, using synthetic malformed values and hand-computed expected results."""

from datetime import date, timedelta

from tarnhouse.operators import feed_health, quarantine
from tarnhouse.operators.port_names import resolve_port_names
from tests.rows import (
    BASE_TIMESTAMP,
    make_crossing,
    make_feed_record,
    create_raw_df,
    make_api_page,
    run,
    make_work,
)
from tests.support import assert_same_rows


def test_only_unambiguous_values_are_recovered_from_quarantine(spark):
    recoverable = [
        ("3/2020", "1"),
        ("Mar 2020", "2"),
        (" 2020-3-5 08:00:00", "3"),
        ("03/2020", "-1,234,567"),
    ]
    valid_or_unrecoverable = [
        ("03/2020", "4"),
        ("03/2020", "1,5"),
        ("03/04/2020", "5"),
        ("13/2020", "6"),
        ("3/2020", "n/a"),
    ]
    raw_df = create_raw_df(
        spark,
        "crossings_raw",
        [
            make_crossing("Alder", *cells)
            for cells in recoverable + valid_or_unrecoverable
        ],
    )
    assert_same_rows(
        quarantine.recover_crossings(quarantine.find_invalid_crossings(raw_df)).select(
            "date", "value"
        ),
        [
            (date(2020, 3, 1), 1),
            (date(2020, 3, 1), 2),
            (date(2020, 3, 5), 3),
            (date(2020, 3, 1), -1234567),
        ],
    )


def test_csv_lines_are_validated_against_their_file_header(spark):
    files = {
        "a.csv": ["", "A,B", '"1,2",3', "1,", "1", "1,2,3", "A,B"],
        "b.csv": ["A", "1"],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert_same_rows(
        quarantine.find_malformed_csv_lines(
            create_raw_df(spark, "crossing_csv_lines", lines)
        ).select("line_no", "reason"),
        [(5, "too_few_cells"), (6, "too_many_cells"), (7, "repeated_header")],
    )


def test_port_name_variants_are_distinguished_from_conflicts(spark):
    verdicts = {
        "Zoë": "usual",
        " ZOË": "respelt",
        "Zoe\u0308": "respelt",
        "Birch": "conflict",
        None: "incomplete",
    }
    raw_df = create_raw_df(
        spark,
        "crossings_raw",
        [make_crossing(name) for name in [*verdicts, "Zoë", None, None]],
    )
    resolved_df = resolve_port_names(raw_df).select(
        "port_name", "verdict", "usual_name"
    )
    assert_same_rows(resolved_df, [(*verdict, "Zoë") for verdict in verdicts.items()])


def test_lateness_is_measured_against_max_timestamp_of_preceding_records(spark):
    records = [make_feed_record(minute=minute) for minute in (0, 60, 59, 10, 61)]
    lateness_df = feed_health.feed_lateness(
        create_raw_df(spark, "works_raw", records * 2), delays=[0, 60, 3000]
    )
    assert_same_rows(lateness_df, [(0, 2, 5, 0.4), (60, 1, 5, 0.2), (3000, 0, 5, 0.0)])


def test_work_counts_as_new_in_earliest_ingest_run(spark):
    runs_df = create_raw_df(
        spark,
        "ingest_runs",
        [run(1, BASE_TIMESTAMP + timedelta(hours=1)), run(2), run(3)],
    )
    pages = [
        make_api_page(
            1, 1, [make_work("A"), make_work("B"), make_work("B"), make_work(None)]
        ),
        make_api_page(2, 1, [make_work("A")]),
    ]
    novelty_df = feed_health.ingest_run_novelty(
        runs_df, create_raw_df(spark, "api_pages", pages)
    ).drop("started_at")
    assert_same_rows(novelty_df, [(1, 4, 1, 0.25), (2, 1, 1, 1.0), (3, 0, 0, None)])
