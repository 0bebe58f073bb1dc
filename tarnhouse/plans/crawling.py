"""Jobs that crawl directories into the catalog and report on the resulting tables, columns and partitions."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
)

from tarnhouse.plans.lake import CLEANED_TABLES, WORKS_TABLE, Lake
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.sources.catalog import Warehouse

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TABLE_STATE_SCHEMA = """
    table_name STRING, table_type STRING, data_format STRING, deprecated BOOLEAN, column_count INT, row_count BIGINT
"""


def crawl_cleaned_tables(lake: Lake) -> Warehouse:
    """Register or update both cleaned tables in the catalog, deprecating any that no longer exist.

    If works have only been cleaned by the streaming job, register its output directory instead.
    """
    warehouse = lake.warehouse()
    for name in CLEANED_TABLES:
        table = lake.cleaned(name)
        if table.exists():
            # An empty year-partitioned table has no data files to infer the schema from.
            has_files = filesystem.has_data_files(lake.spark, table.path)
            warehouse.crawl(name, table.path, None if has_files else table.schema())
        elif name == WORKS_TABLE and filesystem.has_data_files(
            lake.spark, lake.streamed_works
        ):
            warehouse.crawl(name, lake.streamed_works)
        elif warehouse.has_table(name):
            warehouse.deprecate(name)
    return warehouse


def table_states(
    warehouse: Warehouse, table_names: Iterable[str] = CLEANED_TABLES
) -> DataFrame:
    """Return current catalog metadata for the given tables, if registered. ``row_count`` is null when deprecated."""
    states = []
    for name in filter(warehouse.has_table, table_names):
        details = warehouse.details(name)
        deprecated = warehouse.is_deprecated(name)
        row_count = None if deprecated else warehouse.table(name).count()
        states.append(
            (
                name,
                details["Type"],
                details["Provider"],
                deprecated,
                len(warehouse.columns(name)),
                row_count,
            )
        )
    return create_literal_dataframe(warehouse.spark, states, _TABLE_STATE_SCHEMA)


def crawl_columns(warehouse: Warehouse, table_name: str, folder: str) -> DataFrame:
    """Crawl ``folder`` and return each column's type, change status (``added`` or ``kept``) and non-null count."""
    added_columns = warehouse.crawl(table_name, folder).added_columns
    table = warehouse.table(table_name)
    column_stats = (
        struct(
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit("added" if column in added_columns else "kept").alias("change"),
            count(table[index]).alias("non_null_rows"),
        )
        for index, (column, data_type) in enumerate(table.dtypes)
    )
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def crawl_partitions(
    warehouse: Warehouse, table_name: str, folder: str, column: str
) -> DataFrame:
    """Crawl a directory partitioned by ``column`` and return each partition's ``is_new`` flag and row count."""
    added_partitions = [
        unquote(partition)
        for partition in warehouse.crawl(table_name, folder).added_partitions
    ]
    partition = concat(
        lit(f"{column}="), coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
    )
    counts = (
        warehouse.table(table_name).groupBy(column).agg(count("*").alias("row_count"))
    )
    return counts.select(
        column, partition.isin(added_partitions).alias("is_new"), "row_count"
    )
