"""Jobs that register cleaned tables in the catalog, describe them, and export results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tarnhouse.functions.json_text import encode_object
from tarnhouse.operators.cleaning import clean_crossings, clean_works
from tarnhouse.operators.relational import union_labelled
from tarnhouse.operators.reports import SUMMARY_KEY, summary_totals, total_crossings
from tarnhouse.plans import crawling, serving, updates, workflow
from tarnhouse.plans.etl import CleaningRules
from tarnhouse.plans.lake import CLEANED_TABLES, CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.sources import exports
from tarnhouse.sources.catalog import Warehouse

PERIODS = {"all": None, "2020-2025": (2020, 2025)}

_REPORT_COLUMNS = """
    period report position year port_name state border measure total_crossings num_ports avg_per_record
    title cited_by_count author_names institution_names
""".split()


def _populate_warehouse(
    spark: SparkSession, data_dir: str, lake_root: str | None
) -> Warehouse:
    lake = Lake.over(spark, data_dir, lake_root)
    workflow.rebuild_cleaned_tables(lake)
    return crawling.crawl_cleaned_tables(lake)


def _register_by_year(
    lake: Lake, name: str, rows: DataFrame, date_column: str
) -> DataFrame:
    table = updates.write_by_year(rows, date_column, lake.path("cleaned", name))
    warehouse = lake.warehouse()
    warehouse.crawl(name, table.path, table.schema())
    return warehouse.table(name)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the ingest, clean, catalog and export steps. Return the summary with the works table's row count."""
    lake = Lake.over(spark, data_dir, lake_root)
    result = workflow.refresh_warehouse(lake)
    return result.summary.withColumn(
        "works_rows", lit(lake.warehouse().table(WORKS_TABLE).count()).cast("bigint")
    )


def export_crossings_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write crossing totals by state, border and measure to a new CSV export for charting."""
    lake = Lake.over(spark, data_dir, lake_root)
    summary_df, _ = workflow.export_summary(
        lake, clean_crossings(lake.raw_table("crossings_raw"))
    )
    return summary_df


def export_search_documents(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the crossings summary as JSON documents with stable IDs, for loading into a search index."""
    lake = Lake.over(spark, data_dir, lake_root)
    summary_df = summary_totals(clean_crossings(lake.raw_table("crossings_raw")))
    path = exports.export_documents(
        summary_df, SUMMARY_KEY, lake.path("results", "search_documents")
    )
    exported_df = spark.read.schema(
        f"document_id STRING, document {summary_df.schema.simpleString()}"
    ).json(path)
    return exported_df.select(
        "document.*", "document_id", encode_object("document.*").alias("document")
    )


def register_warehouse_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Register both cleaned datasets as external tables, set the current database, and return the catalog state."""
    warehouse = _populate_warehouse(spark, data_dir, lake_root)
    warehouse.use()
    return crawling.table_states(warehouse).drop("deprecated")


def describe_warehouse_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the column names and types registered in the catalog for each cleaned table."""
    warehouse = _populate_warehouse(spark, data_dir, lake_root)
    return union_labelled(
        "table_name", {name: warehouse.describe(name) for name in CLEANED_TABLES}
    )


def show_table_definitions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each table's DDL, verified by dropping the table and recreating it over the same files."""
    warehouse = _populate_warehouse(spark, data_dir, lake_root)
    rows = []
    for name in CLEANED_TABLES:
        ddl = warehouse.definition(name)
        warehouse.drop(name)
        warehouse.sql(ddl)
        rows.append((name, ddl, warehouse.table(name).count()))
    return create_literal_dataframe(
        spark, rows, "table_name STRING, definition STRING, rebuilt_rows BIGINT"
    )


def write_crossings_by_year(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and register cleaned crossings partitioned by year, and return per-year statistics."""
    lake = Lake.over(spark, data_dir, lake_root)
    crossings_df = clean_crossings(lake.raw_table("crossings_raw"))
    partitioned_df = _register_by_year(
        lake, f"{CROSSINGS_TABLE}_by_year", crossings_df, "date"
    )
    return partitioned_df.groupBy(updates.YEAR_COLUMN).agg(
        count("*").alias("row_count"),
        total_crossings(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def write_works_by_year(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and register cleaned works partitioned by publication year, and return per-year statistics."""
    lake = Lake.over(spark, data_dir, lake_root)
    works_df = clean_works(lake.raw_table("works_raw"))
    partitioned_df = _register_by_year(
        lake, f"{WORKS_TABLE}_by_year", works_df, "publication_date"
    )
    return partitioned_df.groupBy(updates.YEAR_COLUMN).agg(
        count("*").alias("row_count"),
        count_distinct("work_id").alias("work_count"),
        F.min("publication_date").alias("first_date"),
        F.max("publication_date").alias("last_date"),
    )


def warehouse_period_reports(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish both tables partitioned by year, then run and export the five saved reports for all ``PERIODS``."""
    lake = Lake.over(spark, data_dir, lake_root)
    workflow.rebuild_cleaned_tables(lake, CleaningRules(by_year=True))
    warehouse = crawling.crawl_cleaned_tables(lake)

    def run_reports(period: str) -> DataFrame:
        results = serving.period_reports(
            warehouse, PERIODS[period], lake.path("results", "reports", period)
        )
        dfs = {
            name: result.rows.withColumnRenamed("total", "total_crossings")
            for name, result in results.items()
        }
        return union_labelled("report", dfs)

    return union_labelled(
        "period", {period: run_reports(period) for period in PERIODS}
    ).select(*_REPORT_COLUMNS)
