"""Test the works feed and run log reports on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

from tarnhouse.queries import loading, quality, warehouse, works
from tests.rows import (
    BASE_TIMESTAMP,
    make_authorship,
    make_feed_record,
    make_api_page,
    run,
    make_work,
)
from tests.support import assert_same_rows

MINUTES_PER_DAY = 24 * 60


def make_concepts(*concepts: str) -> list[dict]:
    return [{"display_name": concept} for concept in concepts]


def make_job_run(
    day_and_time: str,
    records_processed=100,
    records_cleaned=100,
    status="SUCCESS",
    source="a",
    seconds="1",
) -> dict:
    metrics = {
        "records_processed": records_processed,
        "records_cleaned": records_cleaned,
        "processing_duration_seconds": seconds,
    }
    return {
        "job_id": "job",
        "run_timestamp": f"2026-01-{day_and_time}Z",
        "source_file": source,
        "status": status,
        **metrics,
    }


def test_primary_affiliation_does_not_fall_back_to_later_authors_or_institutions(
    answer,
):
    rows = [
        make_feed_record(
            "W1",
            authorships=[
                make_authorship("Ana", "Oak", "Elm", country="XB"),
                make_authorship("Bo", "Fir"),
            ],
        ),
        make_feed_record(
            "W2", authorships=[make_authorship("Ana"), make_authorship("Bo", "Fir")]
        ),
        make_feed_record("W3", authorships=[None, make_authorship("Bo", "Fir")]),
        make_feed_record(None, authorships=[]),
        make_feed_record("W5", title=None),
    ]
    actual_df = answer(works.primary_affiliation, works_raw=rows)
    expected = [
        ("W1", "Ana", "Oak", "XB"),
        ("W2", "Ana", None, None),
        ("W3", None, None, None),
        (None,) * 4,
    ]
    assert_same_rows(
        actual_df.select("work_id", "primary_author", "primary_institution", "country"),
        expected,
    )


def test_recent_works_window_ends_at_latest_arrival_even_if_record_is_invalid(answer):
    publication_dates = {
        "W1": "2025-12-16",
        "W2": "2025-12-17",
        "W3": "2026-01-16",
        "W4": "2026-01-17",
    }
    rows = [
        make_feed_record(work_id, publication_date=day)
        for work_id, day in publication_dates.items()
    ] + [make_feed_record(None, minute=MINUTES_PER_DAY)]
    assert_same_rows(
        answer(works.recent_works, works_raw=rows).select("work_id", "age_days"),
        [("W2", 30), ("W3", 0)],
    )


def test_change_history_starts_new_version_when_values_revert(answer):
    rows = [
        make_feed_record(minute=minute, cited_by_count=count)
        for minute, count in [(0, None), (1, 2**31), (2, 5), (2, None)]
    ]
    history_df = answer(works.work_change_history, works_raw=[*reversed(rows), rows[0]])
    changed_at = BASE_TIMESTAMP + timedelta(minutes=2)
    expected = [
        (1, None, BASE_TIMESTAMP, changed_at, 2),
        (2, 5, changed_at, changed_at, 1),
        (3, None, changed_at, None, 1),
    ]
    assert_same_rows(
        history_df.drop("work_id", "title", "open_access_status"), expected
    )


def test_unaffiliated_author_has_institution_position_zero(answer):
    rows = [
        make_feed_record(
            "W1",
            authorships=[
                None,
                make_authorship("Ana", "Oak", "Oak"),
                make_authorship("Bo"),
            ],
        ),
        make_feed_record("W2"),
    ]
    expected = [
        (1, 0, None, None, None),
        (2, 1, "Ana", "Oak", "XA"),
        (2, 2, "Ana", "Oak", "XA"),
        (3, 0, "Bo", None, None),
    ]
    assert_same_rows(
        answer(works.authorship_rows, works_raw=rows),
        [("W1", *row) for row in expected],
    )


def test_citation_growth_compares_first_and_last_fetch_and_requires_elapsed_time(
    answer,
):
    rows = [
        make_feed_record(minute=minute, cited_by_count=count)
        for minute, count in [(0, 10), (5, 99), (720, 7), (900, None)]
    ]
    rows += [
        make_feed_record("W2", cited_by_count=1),
        make_feed_record("W2", cited_by_count=2),
        rows[0],
    ]
    assert_same_rows(
        answer(works.citation_growth, works_raw=rows), [("W1", 3, 10, 7, -3, -6.0)]
    )


def test_open_access_shares_and_median_of_even_sized_group(answer):
    gold_access = {"is_oa": True, "oa_status": "gold"}
    rows = [
        make_feed_record(f"W{count}", open_access=gold_access, cited_by_count=count)
        for count in (1, 2, 5, 100)
    ]
    actual_df = answer(
        works.open_access_by_month,
        works_raw=[*rows, make_feed_record("W0", cited_by_count=None)],
    )
    assert_same_rows(
        actual_df.drop("month"),
        [("gold", 4, 0.8, 4, 27.0, 3.5), (None, 1, 0.2, 0, None, None)],
    )


def test_top_twenty_per_concept_breaks_ties_by_work_id(answer):
    rows = [
        make_feed_record(
            f"W{n:02d}", concepts=make_concepts("Tides", "Tides"), cited_by_count=7
        )
        for n in range(1, 22)
    ]
    rows += [
        make_feed_record(
            "W00", concepts=make_concepts("Tides", "Winds"), cited_by_count=None
        )
    ]
    actual_df = answer(works.top_cited_per_concept, works_raw=rows).select(
        "concept", "place", "work_id"
    )
    assert_same_rows(
        actual_df, [("Tides", rank, f"W{rank:02d}") for rank in range(1, 21)]
    )


def test_author_impact_computes_h_index(answer):
    rows = [
        make_feed_record(f"A{n}", ["Ana", "Ana"], cited_by_count=count)
        for n, count in enumerate((10, 3, 3, 3, None))
    ]
    rows += [
        make_feed_record("B1", ["Bo", "Cy"], cited_by_count=100),
        make_feed_record("B2", ["Cy"], cited_by_count=2),
        make_feed_record("D", ["Di"]),
    ]
    expected = [
        ("Ana", 5, 5, 19, 3),
        ("Bo", 1, 1, 100, 1),
        ("Cy", 2, 1, 102, 2),
        ("Di", 1, 1, 0, 0),
    ]
    assert_same_rows(answer(works.author_impact, works_raw=rows), expected)


def test_tied_institutions_share_rank_and_next_rank_is_skipped(answer):
    rows = [
        make_feed_record(
            "W1",
            authorships=[
                make_authorship("Ana", "Oak", "Elm"),
                make_authorship("Bo", "Oak"),
            ],
            cited_by_count=4,
        ),
        make_feed_record(
            "W2",
            authorships=[make_authorship("Ana", "Oak", "Elm", "Fir", "Yew")],
            open_access={"is_oa": True},
        ),
    ]
    expected = [(name, 2, 0.75, 4, 1, 1) for name in ("Oak", "Elm")]
    expected += [(name, 1, 0.25, 0, 1, 3) for name in ("Fir", "Yew")]
    assert_same_rows(answer(works.institution_ranking, works_raw=rows), expected)


def test_country_collaboration_uses_jaccard_similarity(answer):
    countries_by_work = {
        "W1": ["XB", "XA", "XA"],
        "W2": ["XA"],
        "W3": ["XB"],
        "W4": ["XB", None],
        "W5": ["XC"],
    }
    rows = [
        make_feed_record(
            work_id,
            authorships=[
                make_authorship("Ana", None, country=code)
                for code in countries_by_work[work_id]
            ],
        )
        for work_id in countries_by_work
    ]
    assert_same_rows(
        answer(works.country_collaboration, works_raw=rows), [("XA", "XB", 1, 0.25)]
    )


def test_previous_share_is_zero_after_month_without_concept_and_null_after_empty_month(
    answer,
):
    publications = [
        ("01", []),
        ("02", ["Tides"]),
        ("02", []),
        ("03", ["Tides"]),
        ("05", ["Tides"]),
    ]
    rows = [
        make_feed_record(
            f"W{n}",
            publication_date=f"2025-{month}-09",
            concepts=make_concepts(*concepts),
        )
        for n, (month, concepts) in enumerate(publications)
    ]
    expected = [
        (date(2025, 2, 1), 1, 0.5, 0.0),
        (date(2025, 3, 1), 1, 1.0, 0.5),
        (date(2025, 5, 1), 1, 1.0, None),
    ]
    assert_same_rows(
        answer(works.concept_trends, works_raw=rows).drop("concept"), expected
    )


def test_coauthor_edge_weight_decreases_with_team_size(answer):
    rows = [
        make_feed_record("W1", ["ana", "Bo", "Bo"], publication_date="2025-01-01"),
        make_feed_record("W2", ["ana", "Bo", "Cy", None]),
    ]
    earlier_date = date(2025, 1, 1)
    later_date = date(2026, 1, 10)
    expected = [
        ("Bo", "ana", 2, 1.5, earlier_date, later_date),
        ("Bo", "Cy", 1, 0.5, later_date, later_date),
        ("Cy", "ana", 1, 0.5, later_date, later_date),
    ]
    assert_same_rows(answer(works.coauthor_pairs, works_raw=rows), expected)


def test_write_works_by_year_preserves_duplicates_and_null_ids(answer):
    rows = [
        make_feed_record(),
        make_feed_record(),
        make_feed_record(None, publication_date="2026-01-01"),
        make_feed_record(publication_date="2026-02-30"),
    ]
    expected = [(2026, 3, 1, date(2026, 1, 1), date(2026, 1, 10))]
    assert_same_rows(answer(warehouse.write_works_by_year, works_raw=rows), expected)


def test_backfill_ignores_date_window_and_cursor_and_skips_malformed_pages(answer):
    first_page = make_api_page(
        1,
        1,
        [make_work("old", ["Ana"], publication_date="1999-01-01", concepts=[None])],
        cursor=None,
    )
    pages = [
        first_page,
        first_page,
        {"run_id": 1, "page_no": 2, "body": None},
        make_api_page(1, 3, [{"id": "bare"}, {"id": "bare"}]),
    ]
    actual_df = answer(loading.backfill_from_pages, api_pages=pages)
    expected = [
        (1, 1, "old", 1, 1),
        (3, 1, "bare", None, None),
        (3, 2, "bare", None, None),
    ]
    assert_same_rows(
        actual_df.select(
            "page_no", "position", "id", "authorship_count", "concept_count"
        ),
        expected,
    )


def test_field_coverage_counts_lost_institutions_only_when_present_in_source(answer):
    rows = [
        make_feed_record(
            authorships=[make_authorship("Ana", "Oak"), None],
            doi="",
            open_access={"is_oa": False},
        ),
        make_feed_record(None, authorships=[None], open_access={"oa_status": "gold"}),
        make_feed_record(title=None, authorships=[make_authorship(None, "Oak")]),
    ]
    assert_same_rows(
        answer(quality.work_field_coverage, works_raw=rows),
        [(BASE_TIMESTAMP.date(), 3, 1, 1, 2, 2, 2, 1, 1)],
    )


def test_work_counts_as_new_on_earliest_fetch_date_despite_late_arrival(answer):
    duplicate_record = make_feed_record("W1", minute=MINUTES_PER_DAY)
    rows = [
        duplicate_record,
        duplicate_record,
        make_feed_record("W1", minute=MINUTES_PER_DAY),
        make_feed_record("W2", minute=MINUTES_PER_DAY),
        make_feed_record("W2", minute=MINUTES_PER_DAY),
        make_feed_record(None),
        make_feed_record(),
    ]
    expected = [
        (date(2026, 1, 15), 1, 1, 1, 1, 0.0),
        (date(2026, 1, 16), 5, 4, 2, 1, 0.75),
    ]
    assert_same_rows(answer(quality.refetch_rate_by_day, works_raw=rows), expected)


def test_daily_health_uses_complete_successful_runs_for_totals_and_all_runs_for_duration(
    answer,
):
    rows = [make_job_run("01T00:00:00", 100, 80, seconds="2")] * 2 + [
        make_job_run("01T01:00:00", 50, None, seconds="-1")
    ]
    rows += [
        make_job_run("01T23:59:59", 7, 7, "FAILED", seconds="7.0"),
        make_job_run("01T24:00:00"),
        make_job_run("02T00:00:00", 0, 0),
    ]
    expected = [
        ("job", date(2026, 1, 1), 3, 1, 100, 80, 0.2, 4.5, 7.0),
        ("job", date(2026, 1, 2), 1, 0, 0, 0, None, 1.0, 1.0),
    ]
    assert_same_rows(answer(quality.run_log_daily_health, job_runs=rows), expected)


def test_failure_with_same_timestamp_as_last_success_is_not_counted(answer):
    rows = [
        make_job_run("01T00:00:10"),
        *(
            make_job_run(f"01T00:00:{second}", status="FAILED")
            for second in ("05", "10", "20", "20")
        ),
    ]
    rows += [make_job_run("01T00:01:00", status="FAILED", source="b")]
    last_success_a, last_run_a, last_run_b = (
        datetime(2026, 1, 1) + timedelta(seconds=seconds) for seconds in (10, 20, 60)
    )
    expected = [
        ("job", "a", last_run_a, last_success_a, 1, 50),
        ("job", "b", last_run_b, None, 1, None),
    ]
    assert_same_rows(answer(quality.latest_run_per_source, job_runs=rows), expected)


def test_row_loss_baseline_looks_back_exactly_168_hours_and_excludes_current_timestamp(
    answer,
):
    run_time_by_source = {
        "edge": "08T00:00:00",
        "beyond": "08T00:00:01",
        "same": "01T00:00:00",
    }
    rows = [
        make_job_run("01T00:00:00", source=source)
        for source in (*run_time_by_source, "mild")
    ]
    rows += [
        make_job_run(run_time, 100, 89, source=source)
        for source, run_time in run_time_by_source.items()
    ]
    rows += [make_job_run("02T00:00:00", 100, 90, source="mild")]
    expected = [("job", "edge", "2026-01-08T00:00:00Z", 100, 89, 0.89, 1.0)]
    assert_same_rows(answer(quality.run_loss_alerts, job_runs=rows), expected)


def test_workflow_triggered_run_does_not_fill_schedule_gap(answer):
    run_starts = [
        (59, "schedule"),
        (60, "workflow"),
        (179, "workflow"),
        (180, "schedule"),
        (240, "schedule"),
        (999, "workflow"),
    ]
    rows = [
        run(run_id, BASE_TIMESTAMP + timedelta(minutes=minute), trigger)
        for run_id, (minute, trigger) in enumerate(run_starts)
    ]
    expected = [
        (BASE_TIMESTAMP + timedelta(hours=1), BASE_TIMESTAMP + timedelta(hours=2), 2, 2)
    ]
    assert_same_rows(answer(quality.missed_ingest_hours, ingest_runs=rows), expected)
