"""Test crossing reports on small inputs against hand-calculated results."""

import math
from datetime import date, timedelta

from tarnhouse.queries import crossings, quality, warehouse
from tests.rows import BASE_TIMESTAMP, make_crossing, make_feed_record
from tests.support import assert_same_rows

SERIES_KEY = ("Alder", "North", "Cars")


def count(month: str, value: object, port: str = "Alder", **overrides) -> dict:
    return make_crossing(port, month, str(value), **overrides)


def test_yearly_trend_requires_prior_year_for_growth_and_flags_tied_peaks(answer):
    rows = [
        count("01/2018", 0),
        count("01/2019", 20),
        count("01/2020", 30),
        count("01/2022", 30),
    ]
    rows += [count("01/2020", 10, border=None), count("01/2021", "n/a")]
    expected = [
        ("Northern", 2018, 0, None, None, False),
        ("Northern", 2019, 20, None, 1.0, False),
        ("Northern", 2020, 30, 0.5, 0.75, True),
        ("Northern", 2022, 30, None, 1.0, True),
        (None, 2020, 10, None, 0.25, True),
    ]
    assert_same_rows(
        answer(crossings.border_yearly_trend, crossings_raw=rows), expected
    )


def test_summary_slices_distinguish_null_state_from_subtotal(answer):
    rows = [
        count("01/2020", 1),
        count("02/2020", 2),
        count("01/2020", "n/a", "Birch", state=None),
    ]
    slices_df = answer(crossings.crossings_summary_slices, crossings_raw=rows)
    by_state_df = slices_df.filter("NOT by_border AND NOT by_measure").drop(
        "by_border", "by_measure", "border", "measure"
    )
    assert_same_rows(
        by_state_df,
        [(True, "North", 2, 3, 1), (True, None, 1, None, 1), (False, None, 3, 3, 2)],
    )
    assert slices_df.count() == 4 * 2 + 4


def test_previous_port_rank_can_be_outside_top_ten(answer):
    rows = [count("01/2019", 50, f"P{rank:02d}") for rank in range(1, 13)]
    rows += [
        count("01/2020", 9, "P12"),
        count("01/2020", 9, "Q"),
        count("01/2022", 1, "P12"),
    ]
    ranked_df = answer(crossings.top_ports_per_year, crossings_raw=rows)
    expected = [(2019, rank, f"P{rank:02d}", None) for rank in range(1, 11)]
    expected += [(2020, 1, "P12", 12), (2020, 2, "Q", None), (2022, 1, "P12", None)]
    assert_same_rows(
        ranked_df.select("year", "place", "port_name", "previous_place"), expected
    )


def test_rolling_year_window_spans_twelve_months_not_twelve_rows(answer):
    rows = [
        count("01/2020", 1),
        count("2020-12-31", 4),
        count("12/2020", 6),
        count("01/2021", 100),
    ]
    expected = [
        (*SERIES_KEY, date(2020, 1, 1), 1, 1, 1, None),
        (*SERIES_KEY, date(2020, 12, 1), 10, 11, 2, None),
        (*SERIES_KEY, date(2021, 1, 1), 100, 110, 2, 1),
    ]
    assert_same_rows(answer(crossings.port_rolling_year, crossings_raw=rows), expected)


def test_seasonal_index_is_relative_to_mean_monthly_total(answer):
    rows = [
        count("01/2020", 10),
        count("01/2021", 5),
        count("01/2021", 15, "Birch"),
        count("07/2020", 60),
    ]
    expected = [
        ("Northern", "Cars", 1, 2, 15.0, 0.5),
        ("Northern", "Cars", 7, 1, 60.0, 2.0),
    ]
    assert_same_rows(
        answer(
            crossings.seasonal_index, crossings_raw=[*rows, count("07/2021", "n/a")]
        ),
        expected,
    )


def test_reporting_gaps_include_unparseable_counts_but_not_zeros(answer):
    rows = [
        count("10/2019", 1),
        count("11/2019", 0),
        count("01/2020", "n/a"),
        count("03/2020", 1),
        count("06/2020", "?"),
    ]
    expected = [(*SERIES_KEY, date(2019, 12, 1), date(2020, 2, 1), 3)]
    assert_same_rows(
        answer(crossings.port_reporting_gaps, crossings_raw=rows), expected
    )


def test_port_directory_uses_latest_valid_coordinates(answer):
    rows = [
        count("01/2020", 1, latitude=80.0),
        count("02/2020", 2, latitude=5.0, longitude=9.0, measure="Buses"),
        count("02/2020", 3, latitude=6.0, longitude=8.0, measure=None),
        count("03/2020", 4, latitude=0.0, longitude=0.0),
        count("2020-04-15", "n/a", latitude=91.0),
    ]
    expected = [
        ("Alder", "North", date(2020, 1, 1), date(2020, 4, 15), 2, 10, 6.0, 8.0)
    ]
    assert_same_rows(answer(crossings.port_directory, crossings_raw=rows), expected)


def test_outliers_require_five_samples_and_over_threefold_deviation_from_median(answer):
    rows = [
        count(f"01/{year}", value)
        for year, value in enumerate((9, 10, 29, 31, 90, 91), 2010)
    ]
    rows += [
        count(f"02/{year}", value) for year, value in enumerate((1, 1, 1, 1000), 2010)
    ]
    expected = [
        (*SERIES_KEY, date(2010, 1, 1), 9, 30.0, "low"),
        (*SERIES_KEY, date(2015, 1, 1), 91, 30.0, "high"),
    ]
    assert_same_rows(
        answer(crossings.port_outlier_months, crossings_raw=rows), expected
    )


def test_write_crossings_by_year_summarizes_each_partition(answer):
    rows = [
        count("2019-12-31", "n/a"),
        count("01/2020", 2),
        count("01/2020", 2),
        count("2020-06-15", 3),
    ]
    expected = [
        (2019, 1, None, date(2019, 12, 31), date(2019, 12, 31)),
        (2020, 3, 7, date(2020, 1, 1), date(2020, 6, 15)),
    ]
    assert_same_rows(
        answer(warehouse.write_crossings_by_year, crossings_raw=rows), expected
    )


def test_date_format_profile_classifies_may_as_full_month_name(answer):
    date_strings = [
        "May 2020",
        "MARCH 2021",
        "mar 2020",
        "03/2020",
        "3/2020",
        "2021-02-30",
        " 03/2020",
        None,
    ]
    expected = [
        ("MMMM yyyy", 2, 0.25, date(2020, 5, 1), date(2021, 3, 1)),
        ("MMM yyyy", 1, 0.125, date(2020, 3, 1), date(2020, 3, 1)),
        ("MM/yyyy", 1, 0.125, date(2020, 3, 1), date(2020, 3, 1)),
        ("unreadable", 3, 0.375, None, None),
        ("missing", 1, 0.125, None, None),
    ]
    formats_df = answer(
        quality.crossing_date_spellings,
        crossings_raw=[count(text, 1) for text in date_strings],
    )
    assert_same_rows(formats_df, expected)


def test_column_profile_treats_empty_string_and_nan_as_non_null(answer):
    rows = [
        make_crossing(name, latitude=math.nan) for name in ("", "a", "A", "a", None)
    ]
    profile_df = answer(quality.crossing_column_profile, crossings_raw=rows)
    expected = [
        ("port_name", 5, 1, 3, 2),
        ("latitude", 5, 0, 1, 5),
        ("point_text", 5, 5, 0, 0),
    ]
    assert_same_rows(
        profile_df.filter(profile_df.column_name.isin([row[0] for row in expected])),
        expected,
    )


def test_duplicates_match_on_parsed_date_and_excess_is_total_minus_distinct_sum(answer):
    rows = [
        count("03/2020", 5),
        count("March 2020", 5),
        count("2020-03-01", 7),
        count("03/2020", "n/a"),
        count("04/2020", 5),
    ]
    duplicates_df = answer(quality.repeated_crossing_reports, crossings_raw=rows)
    assert_same_rows(duplicates_df, [(*SERIES_KEY, date(2020, 3, 1), 4, 2, 5)])


def test_wkt_point_is_parsed_longitude_first(answer):
    rows = [
        make_crossing(point_text=wkt)
        for wkt in ("POINT (2 1)", "POINT (2.00005 1)", "POINT (1 2)", "POINT(2 1)")
    ]
    rows += [
        make_crossing(point_text="POINT (2 1)", latitude=math.nan),
        make_crossing(longitude=None),
    ]
    result_df = answer(quality.point_coordinate_check, crossings_raw=rows).select(
        "verdict", "row_count"
    )
    assert dict(result_df.collect()) == {
        "same": 2,
        "different": 1,
        "coordinates_only": 1,
        "point_only": 1,
        "neither": 1,
    }


def test_quality_rules_skip_rows_they_cannot_evaluate(answer):
    rows = [count("01/2020", value) for value in (-5, 0, "n/a", 7)] + [
        count("unknown", -1)
    ]
    checks_df = answer(
        quality.check_cleaned_rows,
        crossings_raw=rows,
        works_raw=[make_feed_record(None), make_feed_record()],
    )
    metrics = {row.rule: row[2:] for row in checks_df.collect()}
    assert (metrics["count_is_readable"], metrics["count_is_not_negative"]) == (
        (4, 1, 0.25),
        (3, 1, 1 / 3),
    )
    assert (metrics["id_is_known"], metrics["access_flag_fits_status"]) == (
        (2, 1, 0.5),
        (0, 0, None),
    )


def test_revision_audit_compares_latest_upload_with_all_replaced_rows(answer):
    def make_revision(revision_id: int, hours: int, month: str, value: int) -> dict:
        return {
            "revision_id": revision_id,
            "uploaded_at": BASE_TIMESTAMP + timedelta(hours=hours),
            **count(month, value),
        }

    revisions = [
        make_revision(1, 2, "March 2020", 9),
        make_revision(2, 1, "03/2020", 100),
        make_revision(3, 1, "04/2020", 4),
    ]
    audit_df = answer(
        quality.revision_audit,
        crossings_raw=[count("03/2020", 5)] * 2,
        crossing_revisions=revisions,
    )
    actual_df = audit_df.select(
        "revision_id", "replaced_rows", "old_total", "new_value", "change"
    )
    assert_same_rows(actual_df, [(1, 2, 10, 9, -1), (3, 0, None, 4, 4)])
