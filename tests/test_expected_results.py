"""Compare queries with their reference SQL, where it exists, on the sample, edge-case and empty datasets."""

import pytest

from tarnhouse.queries.expected import SQL_FOLDER, load_expected_sql
from tarnhouse.queries.listing import all_queries
from tests.support import assert_matches_sql, connect_duckdb, on_all_tables

QUERIES_WITH_REFERENCE_SQL = [
    name for name in all_queries() if (SQL_FOLDER / f"{name}.sql").exists()
]
CATALOG_QUERIES = [
    "refresh_warehouse",
    "register_warehouse_tables",
    "write_crossings_by_year",
    "write_works_by_year",
]
ORDERED_QUERIES = [
    "yearly_crossings",
    "busiest_ports",
    "top_cited_works",
    "yearly_by_border",
    "export_crossings_summary",
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_REFERENCE_SQL if name not in CATALOG_QUERIES]
)
@on_all_tables
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, data_dir), load_expected_sql(name), data_dir
    )


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_catalog_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, data_dir), load_expected_sql(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert connect_duckdb(awkward_dir).sql(load_expected_sql(name)).fetchall()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_report_row_order_matches_reference_sql(spark, awkward_dir, name):
    rows = all_queries()[name](spark, awkward_dir).collect()
    assert rows == connect_duckdb(awkward_dir).sql(load_expected_sql(name)).fetchall()
