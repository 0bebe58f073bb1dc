import json
from datetime import datetime

import pytest

from tarnhouse.operators import skew
from tarnhouse.operators.paging import (
    IngestRules,
    ingest_run_summary,
    ingested_works,
    explode_pages,
)
from tarnhouse.plans.ingest import ingest_works
from tarnhouse.sources.ingested import IngestedWorks
from tarnhouse.sources.raw_tables import read_raw_table
from tests.rows import deliver, create_raw_df, make_api_page, run, make_work
from tests.support import assert_same_rows, get_shuffled_columns

# Synthetic page with a deliberately malformed JSON body.
MALFORMED_PAGE = {"run_id": 1, "page_no": 2, "body": '{"results": ['}

EVERY_THIRD_PAGE_RECENT = [
    make_api_page(1, n, [make_work(publication_date=f"202{n % 3 + 4}-01-10")])
    for n in range(1, 700)
]


@pytest.mark.parametrize(
    ("pages", "outcome"),
    [
        (
            [make_api_page(1, 1, 50), make_api_page(1, 2, 0), make_api_page(1, 3, 50)],
            ("success", 50, 2, "empty_page"),
        ),
        (
            [
                make_api_page(1, 1, 50),
                make_api_page(1, 2, 50, cursor=""),
                make_api_page(1, 3, 50),
            ],
            ("success", 100, 2, "no_cursor"),
        ),
        (
            [
                make_api_page(1, 3, 80, cursor=None),
                make_api_page(1, 2, 80),
                make_api_page(1, 1, 80),
            ],
            ("success", 200, 3, "cap"),
        ),
        ([make_api_page(1, 1, 200), MALFORMED_PAGE], ("success", 200, 1, "cap")),
        ([make_api_page(1, 1, 199), MALFORMED_PAGE], ("failed", 0, 2, "bad_page")),
        (
            [
                make_api_page(1, 1, 5),
                make_api_page(1, 1, 5),
                make_api_page(1, 7, 5),
                make_api_page(2, 1, 5),
            ],
            ("success", 10, 2, "no_more_pages"),
        ),
        (EVERY_THIRD_PAGE_RECENT, ("success", 200, 599, "cap")),
        ([], ("success", 0, 0, "no_more_pages")),
    ],
)
def test_pagination_ends_at_first_stop_condition(spark, pages, outcome):
    runs, pages = create_raw_df(spark, "ingest_runs", [run(1)]), create_raw_df(
        spark, "api_pages", pages
    )
    summary = ingest_run_summary(runs, pages).select(
        "status", "records_ingested", "pages_read", "stop_reason"
    )
    assert summary.collect() == [outcome]
    assert sorted(
        row.position for row in ingested_works(runs, pages).collect()
    ) == list(range(1, outcome[1] + 1))


def test_date_window_is_inclusive_and_applied_before_record_cap(spark):
    dates = ["2023-12-31", "2024-02-01", "2024-01-01", "2024-01-31", "2024-01-15"]
    runs = create_raw_df(spark, "ingest_runs", [run(1, datetime(2024, 1, 31, 0, 5))])
    pages = create_raw_df(
        spark,
        "api_pages",
        [make_api_page(1, 1, [make_work(publication_date=day) for day in dates])],
    )
    ingested_df = ingested_works(runs, pages, IngestRules(cap=2)).select(
        "position", "publication_date"
    )
    assert sorted(ingested_df.collect()) == [(1, "2024-01-01"), (2, "2024-01-31")]


def test_ingest_appends_selected_fields_in_small_files_and_skips_landed_runs(
    spark, tmp_path
):
    pages = create_raw_df(
        spark,
        "api_pages",
        [
            make_api_page(run_id, 1, [make_work(title="Zoë", volume=3)] * 5)
            for run_id in (1, 2)
        ],
    )
    first_run = create_raw_df(spark, "ingest_runs", [run(1)])
    assert (
        ingest_works(first_run, pages, str(tmp_path), IngestRules(records_per_file=2))
        == 5
    )
    landed_files = {path: path.read_bytes() for path in tmp_path.rglob("*.json")}
    assert sorted(content.count(b"\n") for content in landed_files.values()) == [
        1,
        2,
        2,
    ]

    record = json.loads(
        next(iter(landed_files.values())).splitlines()[0].decode("utf-8")
    )
    assert (record["title"], record["doi"], "volume" in record) == ("Zoë", None, False)

    both_runs = create_raw_df(spark, "ingest_runs", [run(1), run(2)])
    assert [ingest_works(both_runs, pages, str(tmp_path)) for _ in range(2)] == [5, 0]
    assert IngestedWorks(spark, str(tmp_path)).read().count() == 10
    assert {path: path.read_bytes() for path in landed_files} == landed_files


def test_incremental_ingest_of_late_pages_matches_full_load(spark, tmp_path):
    appended_pages = [
        [make_api_page(1, 1, 3)],
        [make_api_page(1, 2, 3), make_api_page(1, 1, 3)],
        [make_api_page(1, 3, 3)],
    ]
    late_page_shifts_cutoff = [
        [make_api_page(2, 1, 3), make_api_page(2, 3, 3)],
        [],
        [make_api_page(2, 2, 3)],
    ]
    late_page_ends_run = [
        [make_api_page(3, 3, 3)],
        [make_api_page(3, 1, 3)],
        [make_api_page(3, 2, 1, cursor=None)],
    ]
    fails_and_recovers = [
        [make_api_page(4, 1, 3)],
        [MALFORMED_PAGE | {"run_id": 4, "page_no": 3}],
        [make_api_page(4, 2, 0)],
    ]
    fails_in_last_batch = [
        [make_api_page(5, 1, 3)],
        [],
        [MALFORMED_PAGE | {"run_id": 5}],
    ]
    scenarios = (
        appended_pages,
        late_page_shifts_cutoff,
        late_page_ends_run,
        fails_and_recovers,
        fails_in_last_batch,
    )
    runs = create_raw_df(spark, "ingest_runs", map(run, range(1, 6)))
    rules = IngestRules(cap=7)
    ingested = IngestedWorks(spark, str(tmp_path))
    received_pages = []

    for batch in zip(*scenarios, strict=True):
        received_pages += [page for pages in batch for page in pages]
        pages = create_raw_df(spark, "api_pages", received_pages)
        ingest_works(runs, pages, str(tmp_path), rules)
        expected = (
            ingested_works(runs, pages, rules)
            .select("run_id", "position", "id")
            .collect()
        )
        assert_same_rows(ingested.read().select("run_id", "position", "id"), expected)

    assert_same_rows(
        ingested.read().groupBy("run_id").count(), [(1, 7), (2, 7), (3, 4), (4, 3)]
    )
    assert_same_rows(
        ingested.read_landing().select("id"), [row[2:] for row in expected]
    )
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == len(set(lines))


def test_rerun_does_not_read_landed_json(spark, tmp_path):
    runs = create_raw_df(spark, "ingest_runs", [run(1)])
    ingest_works(
        runs, create_raw_df(spark, "api_pages", [make_api_page(1, 1, 5)]), str(tmp_path)
    )
    for path in tmp_path.rglob("*.json"):
        path.write_text(
            "Deliberately corrupted for the test: reading this fails its checksum."
        )
    assert (
        ingest_works(
            runs,
            create_raw_df(
                spark, "api_pages", [make_api_page(1, 1, 5), make_api_page(1, 2, 2)]
            ),
            str(tmp_path),
        )
        == 2
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_page_bodies_are_not_shuffled_when_pages_are_unique(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deliver(tmp_path, "api_pages", [make_api_page(1, 1, 5), make_api_page(1, 2, 5)])
    pages = read_raw_table(spark, str(tmp_path), "api_pages")
    for works_df in (
        ingested_works(create_raw_df(spark, "ingest_runs", [run(1)]), pages),
        explode_pages(pages),
    ):
        assert "body" not in get_shuffled_columns(works_df) and works_df.count() == 10
    assert "body" in get_shuffled_columns(pages.repartition(2))
