import shutil
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tarnhouse.operators import reports
from tarnhouse.plans import crawling
from tarnhouse.plans.lake import CROSSINGS_TABLE, WORKS_TABLE, Lake
from tarnhouse.queries import warehouse as queries
from tarnhouse.queries.expected import load_expected_sql
from tarnhouse.sources.catalog import CrawlResult, Warehouse
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "database"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "it's a table")


def test_crawl_is_idempotent(spark, warehouse, folder):
    spark.range(3).write.parquet(folder)
    assert warehouse.crawl("numbers", folder).created
    assert warehouse.crawl("numbers", folder) == CrawlResult()
    assert warehouse.sql('SELECT sum("id") FROM numbers').first()[0] == 3
    assert spark.catalog.currentDatabase() != warehouse.database


def test_new_columns_are_added_and_read_as_null_from_old_files(
    spark, warehouse, folder
):
    spark.range(1).write.parquet(folder)
    warehouse.crawl("numbers", folder)
    old_files = set(warehouse.table("numbers").inputFiles())
    spark.range(1, 2).withColumn("a note", lit("new")).write.parquet(
        folder, mode="append"
    )

    assert warehouse.crawl("numbers", folder).added_columns == ("a note",)
    assert warehouse.describe("numbers").collect() == [
        (1, "id", "bigint"),
        (2, "a note", "string"),
    ]
    assert_same_rows(warehouse.table("numbers"), [(0, None), (1, "new")])
    assert old_files < set(warehouse.table("numbers").inputFiles())


def test_crawl_updates_table_location_and_column_type(spark, warehouse, folder):
    spark.range(1).write.parquet(f"{folder}/1")
    spark.range(2).write.parquet(f"{folder}/2")
    spark.range(1).select(lit("x").alias("id")).write.parquet(f"{folder}/3")
    warehouse.crawl("numbers", f"{folder}/1")
    warehouse.sql("ALTER TABLE numbers SET TBLPROPERTIES ('team' = 'ports')")
    for version, expected in ((2, [(0,), (1,)]), (3, [("x",)])):
        warehouse.crawl("numbers", f"{folder}/{version}")
        assert_same_rows(warehouse.table("numbers"), expected)
    assert "'team' = 'ports'" in warehouse.definition("numbers")


def test_table_is_deprecated_while_data_is_missing(spark, warehouse, folder):
    spark.range(3).write.parquet(folder)
    warehouse.crawl("numbers", folder)
    shutil.rmtree(folder)
    assert warehouse.crawl("numbers", folder).deprecated
    assert (
        warehouse.is_deprecated("numbers")
        and warehouse.describe("numbers").count() == 1
    )

    spark.range(2).write.parquet(folder)
    warehouse.crawl("numbers", folder)
    assert (
        not warehouse.is_deprecated("numbers")
        and warehouse.table("numbers").count() == 2
    )


def test_new_partitions_are_discovered_and_pruned(spark, warehouse, folder):
    def write_partition(year):
        spark.range(2).withColumn("year", lit(year)).write.parquet(
            folder, mode="append", partitionBy="year"
        )

    write_partition(2019)
    warehouse.crawl("numbers", folder)
    write_partition(2020)
    assert warehouse.table("numbers").count() == 2
    assert warehouse.crawl("numbers", folder).added_partitions == ("year=2020",)
    assert warehouse.crawl("numbers", folder) == CrawlResult()

    filtered_df = warehouse.table("numbers").filter("year = 2020")
    assert filtered_df.count() == 2 and "PartitionFilters" in get_physical_plan(
        filtered_df
    )


def test_crawl_reports_added_partitions_and_columns(spark, warehouse, folder):
    def write_partition(state, **extra_columns):
        df = spark.range(2).withColumns(
            {**extra_columns, "state": lit(state).cast("string")}
        )
        df.write.parquet(folder, mode="append", partitionBy="state")

    write_partition("North")
    warehouse.crawl("counts", folder)
    write_partition("a/b=c")
    write_partition(None)
    partitions_df = crawling.crawl_partitions(warehouse, "counts", folder, "state")
    assert_same_rows(
        partitions_df, [("North", False, 2), ("a/b=c", True, 2), (None, True, 2)]
    )

    write_partition("North", lane=lit(1))
    expected_columns = [
        ("id", "bigint", "kept", 8),
        ("lane", "int", "added", 2),
        ("state", "string", "kept", 6),
    ]
    assert_same_rows(
        crawling.crawl_columns(warehouse, "counts", folder), expected_columns
    )


def test_crawl_rejects_managed_table(spark, warehouse, folder):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.owned")
    spark.range(1).select(lit("x").alias("id")).write.parquet(folder)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.crawl("owned", folder)
    assert warehouse.table("owned").count() == 3


def test_describe_returns_cleaned_table_schemas(spark, data_dir):
    schemas = {
        CROSSINGS_TABLE: "port_name string, state string, port_code bigint, border string, date date, measure string, "
        "value int, latitude double, longitude double",
        WORKS_TABLE: "work_id string, title string, publication_date date, cited_by_count int, is_open_access boolean, "
        "open_access_status string, author_names string, institution_names string",
    }
    expected = [
        (table, position, *column.split())
        for table, ddl in schemas.items()
        for position, column in enumerate(ddl.split(", "), 1)
    ]
    assert_same_rows(queries.describe_warehouse_tables(spark, data_dir), expected)


def test_ddl_recreates_tables(spark, data_dir, tmp_path):
    tables = {
        row.table_name: row
        for row in queries.show_table_definitions(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    for name, query_name in (
        (CROSSINGS_TABLE, "clean_crossings"),
        (WORKS_TABLE, "clean_works"),
    ):
        expected = connect_duckdb(data_dir).sql(load_expected_sql(query_name))
        assert all(
            part in tables[name].definition
            for part in ("parquet", str(tmp_path), *expected.columns)
        )
        assert tables[name].rebuilt_rows == len(expected.fetchall())


def test_sql_on_registered_tables_matches_standard_reports(
    spark, awkward_dir, tmp_path
):
    queries.register_warehouse_tables(spark, awkward_dir, str(tmp_path))
    warehouse = Lake(spark, str(tmp_path)).warehouse()
    crossings_df = spark.table(CROSSINGS_TABLE)
    works_df = spark.table(f"data_warehouse.{WORKS_TABLE}")
    reports_by_sql = {
        "SELECT year(date), sum(value) FROM border_crossing GROUP BY ALL": reports.yearly_crossings(
            crossings_df
        ),
        "SELECT port_name, state, sum(value) FROM border_crossing GROUP BY ALL": reports.busiest_ports(
            crossings_df, 999
        ),
        "SELECT title, cited_by_count, author_names, institution_names FROM works GROUP BY ALL": (
            reports.top_cited_works(works_df, 999)
        ),
        "SELECT year(date), border, sum(value), count(DISTINCT port_name), round(avg(value)) "
        "FROM border_crossing GROUP BY ALL": reports.yearly_by_border(crossings_df),
        "SELECT state, border, measure, sum(value) FROM data_warehouse.border_crossing GROUP BY ALL": (
            reports.crossings_summary(crossings_df)
        ),
    }
    for sql, report_df in reports_by_sql.items():
        assert_same_rows(warehouse.sql(sql), report_df)
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        warehouse.sql('SELECT count(DISTINCT "no such column") FROM border_crossing')
