from datetime import date

import pytest

from tarnhouse.functions.dates import CROSSING_DATE_FORMATS, SHORT_MONTH
from tarnhouse.operators import quarantine, reports
from tarnhouse.operators.cleaning import clean_crossings, clean_works
from tarnhouse.operators.relational import union_batches
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.sources.raw_tables import read_raw_table
from tests.rows import make_authorship, make_crossing, make_feed_record, create_raw_df
from tests.support import assert_same_rows


def cleaned(spark, *rows):
    return clean_crossings(create_raw_df(spark, "crossings_raw", rows))


def test_unparseable_count_becomes_null_and_unparseable_date_drops_row(spark):
    cleaned_df = cleaned(
        spark,
        make_crossing("kept", "March 2020", "12.7"),
        make_crossing("blanked", "2020-03-15", "1,234"),
        make_crossing("", "03/2020", ""),
        make_crossing("short month", "Mar 2020"),
        make_crossing("no count", value_text=None),
        make_crossing(None),
    )
    expected = [
        ("kept", date(2020, 3, 1), 12),
        ("blanked", date(2020, 3, 15), None),
        ("", date(2020, 3, 1), None),
    ]
    assert_same_rows(cleaned_df.select("port_name", "date", "value"), expected)


def test_short_month_names_are_parsed_when_format_is_enabled(spark):
    raw_df = create_raw_df(
        spark, "crossings_raw", [make_crossing(date_text="Mar 2020")]
    )
    assert clean_crossings(
        raw_df, (*CROSSING_DATE_FORMATS, SHORT_MONTH)
    ).first().date == date(2020, 3, 1)


def test_cleaned_and_dropped_counts_sum_to_raw_count(spark, awkward_dir):
    raw_df = read_raw_table(spark, awkward_dir, "crossings_raw")
    invalid_df = quarantine.find_invalid_crossings(raw_df)
    assert invalid_df.columns == [*raw_df.columns, "reason", "dropped"]
    assert (
        clean_crossings(raw_df).count() + invalid_df.filter("dropped").count()
        == raw_df.count()
    )


@pytest.mark.parametrize(
    ("authorships", "authors", "institutions"),
    [
        (
            [make_authorship("Ana", "U2", "U1"), make_authorship("Bo", "U1", "U3")],
            "Ana, Bo",
            "U2; U1; U3",
        ),
        (
            [make_authorship("Ana", "U1"), make_authorship("Ana", "U1")],
            "Ana, Ana",
            "U1",
        ),
        ([make_authorship("Ana")], "Ana", ""),
        (
            [make_authorship("Ana", "U1"), {"author": {"display_name": "Bo"}}],
            "Ana, Bo",
            None,
        ),
        ([make_authorship("Ana", "U1"), None], "Ana", None),
        (
            [make_authorship(None, "U1"), make_authorship("Bo", None, "U2")],
            "Bo",
            "U1; U2",
        ),
        ([], "", ""),
        (None, None, None),
    ],
)
def test_author_and_institution_names_are_concatenated(
    spark, authorships, authors, institutions
):
    row = clean_works(
        create_raw_df(spark, "works_raw", [make_feed_record(authorships=authorships)])
    ).first()
    assert (row.author_names, row.institution_names) == (authors, institutions)


def test_same_port_name_in_two_states_is_ranked_separately_but_counted_once(spark):
    df = cleaned(
        spark,
        make_crossing(value_text="2"),
        make_crossing(value_text="3", state="South"),
        make_crossing(value_text="n/a"),
    )
    assert reports.busiest_ports(df).collect() == [
        ("Alder", "South", 3),
        ("Alder", "North", 2),
    ]
    assert reports.yearly_by_border(df).collect() == [(2020, "Northern", 5, 1, 3.0)]


def test_busiest_ports_breaks_ties_by_name_with_nulls_last(spark):
    df = cleaned(
        spark,
        make_crossing("B"),
        make_crossing("A", state=None),
        make_crossing("A"),
        make_crossing("0", value_text="n/a"),
    )
    assert reports.busiest_ports(df, k=2).collect() == [
        ("A", "North", 10),
        ("A", None, 10),
    ]


def test_top_cited_deduplicates_before_limit_with_null_counts_last(spark):
    works_df = clean_works(
        create_raw_df(
            spark,
            "works_raw",
            [make_feed_record(cited_by_count=n) for n in (5, 5, 5, 6, None)],
        )
    )
    assert [
        row.cited_by_count for row in reports.top_cited_works(works_df, k=2).collect()
    ] == [6, 5]
    assert [
        row.cited_by_count for row in reports.top_cited_works(works_df, k=4).collect()
    ] == [6, 5, None]
    for k in (0, 2, 4):
        lazy_df = reports.top_cited_works(works_df, k, is_stored=False)
        assert lazy_df.collect() == reports.top_cited_works(works_df, k).collect()


def test_union_batches_fills_missing_columns_with_null(spark):
    first_df = create_literal_dataframe(spark, [(1, "x")], "a INT, b STRING")
    second_df = create_literal_dataframe(spark, [(1,)], "a INT")
    assert_same_rows(
        union_batches(first_df, second_df, first_df), [(1, "x"), (1, None), (1, "x")]
    )
