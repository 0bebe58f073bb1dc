"""Tests for year-range reports and SQL queries that use the original uploaded column names."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tarnhouse.operators import reports
from tarnhouse.plans import crawling, serving, workflow
from tarnhouse.plans.etl import CleaningRules
from tarnhouse.plans.lake import CROSSINGS_TABLE
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.queries.warehouse import warehouse_period_reports
from tests.rows import write_file
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


def test_all_years_period_matches_saved_reports_in_order(spark, data_dir):
    rows = (
        warehouse_period_reports(spark, data_dir)
        .filter("period = 'all'")
        .orderBy("position")
        .collect()
    )
    for name in serving.SAVED_REPORTS:
        expected = connect_duckdb(data_dir).sql(load_expected_sql(name))
        columns = [
            "position",
            *(
                "total_crossings" if column == "total" else column
                for column in expected.columns
            ),
        ]
        actual = [
            tuple(row[column] for column in columns)
            for row in rows
            if row.report == name
        ]
        assert actual == [
            (position, *row) for position, row in enumerate(expected.fetchall(), 1)
        ]


@pytest.mark.parametrize("by_year", [True, False])
def test_period_reports_filter_by_year_and_prune_partitions(lake, tmp_path, by_year):
    other_year_lines = [f"12/{year},Cedar,{year},x" for year in (2019, 2021, 2022)]
    write_file(
        tmp_path / "raw" / "crossings" / "more.csv",
        "Date,Port Name,Value,Year",
        *other_year_lines,
    )
    workflow.refresh_warehouse(lake, cleaning=CleaningRules(by_year=by_year))

    results = serving.period_reports(
        lake.warehouse(), (2020, 2021), lake.path("results")
    )
    assert_same_rows(results["yearly_crossings"].rows, [(2020, 15, 1), (2021, 2021, 2)])
    assert results["top_cited_works"].rows.isEmpty()
    [export_file] = Path(results["yearly_crossings"].export).glob("*.csv")
    assert export_file.read_text() == "year,total_crossings\n2020,15\n2021,2021\n"

    plan = get_physical_plan(
        reports.yearly_crossings(
            serving.read_year_range(lake.warehouse(), CROSSINGS_TABLE, (2020, 2021))
        )
    )
    assert (
        "PartitionFilters: [isnotnull(year" in plan
    ) == by_year and "struct<date:date,value:int>" in plan


def test_columns_resolve_by_uploaded_and_normalized_names(lake, tmp_path):
    header = 'Port Name,Date,Value ($),Value,"say ""a.b`${c}""",Point'
    write_file(
        tmp_path / "raw" / "crossings" / "more.csv",
        header,
        "Birch,03/2020,9,5,x,p",
        "Elm,03/2020,9,7,,p",
    )
    workflow.rebuild_cleaned_tables(lake)
    crawling.crawl_cleaned_tables(lake)
    views = serving.create_upload_alias_views(lake)

    statement = """
        SELECT "Port Name", sum("value"), max("value ($)") FROM border_crossing WHERE port_name < 'C' GROUP BY 1
    """
    result = serving.export_sql(views, statement, lake.path("results"))
    assert_same_rows(result.rows, [("Alder", 10, None), ("Birch", 10, "9")])
    with pytest.raises(AnalysisException):
        views.sql('SELECT "port nmae" FROM border_crossing')

    expected_counts = [
        ("port name", 4, 3),
        ("date", 4, 2),
        ("value", 4, 3),
        ("value ($)", 2, 1),
        ('say "a.b`${c}"', 1, 1),
    ]
    assert_same_rows(serving.count_uploaded_values(lake), expected_counts)
