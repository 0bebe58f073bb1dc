"""Serving layer: run saved reports over a range of years and ad hoc SQL against the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, year

from tarnhouse.operators import reports
from tarnhouse.plans.lake import CLEANED_TABLES, CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.plans.updates import YEAR_COLUMN
from tarnhouse.runtime.scratch import materialize
from tarnhouse.runtime.session import run_concurrently
from tarnhouse.sources.catalog import Warehouse, quote_sql_literal
from tarnhouse.sources.csv_uploads import (
    CROSSING_HEADERS,
    UPLOAD_NAME,
    read_csv,
    upload_headers,
)
from tarnhouse.sources.exports import export_csv

SAVED_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "yearly_crossings": (reports.yearly_crossings, CROSSINGS_TABLE),
    "busiest_ports": (reports.busiest_ports, CROSSINGS_TABLE),
    "top_cited_works": (reports.top_cited_works, WORKS_TABLE),
    "yearly_by_border": (reports.yearly_by_border, CROSSINGS_TABLE),
    "export_crossings_summary": (reports.crossings_summary, CROSSINGS_TABLE),
}


@dataclass(frozen=True)
class ExportedResult:
    """A query result and the directory containing its CSV export."""

    rows: DataFrame
    export: str


def read_year_range(
    warehouse: Warehouse, table: str, year_range: tuple[int, int] | None
) -> DataFrame:
    """Read a cleaned table, optionally filtered to an inclusive year range, pruning partitions where possible."""
    df = warehouse.table(table)
    if year_range is None:
        return df
    is_partitioned = warehouse.is_partitioned(table)
    return df.filter(
        (col(YEAR_COLUMN) if is_partitioned else year(CLEANED_TABLES[table])).between(
            *year_range
        )
    )


def period_reports(
    warehouse: Warehouse, year_range: tuple[int, int] | None, output_dir: str
) -> dict[str, ExportedResult]:
    """Run every saved report over ``year_range`` and export each as a new CSV under ``<output_dir>/<name>``.

    The returned rows also include their ``position`` in the report.
    """

    def run_report(name: str) -> ExportedResult:
        report, table = SAVED_REPORTS[name]
        ordered = report(read_year_range(warehouse, table, year_range)).withColumn(
            "serial", monotonically_increasing_id()
        )
        # An unpartitioned window is safe: reports are top-N lists or have one row per year, state or measure.
        numbered = ordered.withColumn(
            "position", row_number().over(Window.orderBy("serial"))
        ).drop("serial")
        result = materialize(numbered, "report")
        return ExportedResult(
            result,
            export_csv(
                result.orderBy("position").drop("position"), f"{output_dir}/{name}"
            ),
        )

    exports = run_concurrently(
        warehouse.spark, *(partial(run_report, name) for name in SAVED_REPORTS)
    )
    return dict(zip(SAVED_REPORTS, exports, strict=True))


def create_upload_alias_views(lake: Lake) -> Warehouse:
    """Create a database of views over the catalog tables that add lowercase upload headers as column aliases."""
    tables = lake.warehouse()
    views = Warehouse(
        lake.spark, lake.path("warehouse"), f"{lake.database}_as_uploaded"
    )
    for name in filter(tables.has_table, CLEANED_TABLES):
        existing_columns = {column: column for column, _ in tables.columns(name)}
        aliases = (
            get_upload_column_mapping(lake)
            if name == CROSSINGS_TABLE and lake.cleaned(name).exists()
            else {}
        )
        views.create_view(name, tables, existing_columns | aliases)
    return views


def get_upload_column_mapping(lake: Lake) -> dict[str, str]:
    """Map standard and extra upload headers to their columns in the cleaned crossings table."""
    schema = lake.cleaned(CROSSINGS_TABLE).schema()
    standard = {header: header.replace(" ", "_") for header in CROSSING_HEADERS}
    extra = {
        field.metadata[UPLOAD_NAME]: field.name
        for field in schema
        if UPLOAD_NAME in field.metadata
    }
    return {
        header: column
        for header, column in (standard | extra).items()
        if header and column in schema.names
    }


def export_sql(warehouse: Warehouse, statement: str, output_dir: str) -> ExportedResult:
    """Run a query and export its result as a new CSV under ``output_dir``. Double quotes delimit identifiers."""
    result = warehouse.sql(statement)
    return ExportedResult(result, export_csv(result, output_dir))


def count_uploaded_values(lake: Lake) -> DataFrame:
    """Compute ``non_null_rows`` and ``distinct_values`` for each uploaded column retained by cleaning."""
    uploaded_headers = upload_headers(lake.spark, lake.uploads)
    count_queries = [
        f"SELECT {quote_sql_literal(header)} AS column_name, count({identifier}) AS non_null_rows, "
        f"count(DISTINCT {identifier}) AS distinct_values FROM {CROSSINGS_TABLE} HAVING {header in uploaded_headers}"
        for header in get_upload_column_mapping(lake)
        for identifier in ['"' + header.replace('"', '""') + '"']
    ]
    result = export_sql(
        create_upload_alias_views(lake),
        " UNION ALL ".join(count_queries),
        lake.path("results", "sql"),
    )
    return read_csv(lake.spark, result.export, result.rows.schema.toNullable().toDDL())
