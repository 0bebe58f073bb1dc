"""Warehouse catalog: external tables over Parquet directories, kept in sync by crawling the files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.runtime import filesystem
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings

DATABASE = "data_warehouse"

_DEPRECATED = "deprecated"

# Column names come from uploaded headers, so disable ${...} variable substitution in SQL statements.
_NO_SUBSTITUTION_SETTINGS = {"spark.sql.variable.substitute": "false"}
_ANSI_QUOTING_SETTINGS = _NO_SUBSTITUTION_SETTINGS | {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


@dataclass(frozen=True)
class CrawlResult:
    """The catalog changes made by a crawl."""

    created: bool = False
    deprecated: bool = False
    added_columns: Sequence[str] = ()
    added_partitions: Sequence[str] = ()


class Warehouse:
    """A catalog database, created if missing. Its tables are external, so the catalog does not manage their files."""

    def __init__(self, spark: SparkSession, location: str, database: str = DATABASE):
        self.spark = spark
        self.database = database
        location = quote_sql_literal(filesystem.qualify_path(spark, location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
        )

    def use(self) -> None:
        """Set this as the session's current database, so unqualified table names resolve against it."""
        self.spark.catalog.setCurrentDatabase(_quote_identifier(self.database))

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against this database, then restore the session's current database.

        Double quotes delimit identifiers, as in ANSI SQL. Spark would otherwise parse them as string
        literals and silently group by a constant.
        """
        previous_database = self.spark.catalog.currentDatabase()
        self.use()
        try:
            for table in (
                self.spark.sql("SHOW TABLES").filter("NOT isTemporary").collect()
            ):
                self.refresh(table.tableName)
            with session_settings(self.spark, _ANSI_QUOTING_SETTINGS):
                return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, picking up any files that a stream has added."""
        self.refresh(name)
        return self.spark.table(self._qualified(name))

    def refresh(self, name: str) -> None:
        """Invalidate the session's cached file listing for a table."""
        self.spark.catalog.refreshTable(self._qualified(name))

    def create_view(
        self, name: str, source: "Warehouse", columns: Mapping[str, str]
    ) -> None:
        """Create or replace a view of the same-named table in ``source``. ``columns`` maps alias to source column."""
        select_list = ", ".join(
            f"{_quote_identifier(column)} AS {_quote_identifier(alias)}"
            for alias, column in columns.items()
        )
        with session_settings(self.spark, _NO_SUBSTITUTION_SETTINGS):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(name)} AS SELECT {select_list} FROM {source._qualified(name)}"
            )

    def columns(self, name: str) -> list[tuple[str, str]]:
        """Return a table's column names and types without reading its data files."""
        rows = self.spark.sql(f"DESCRIBE TABLE {self._qualified(name)}").collect()
        # DESCRIBE lists partition columns a second time, under headings that start with #.
        return list(
            {
                row.col_name: row.data_type
                for row in rows
                if not row.col_name.startswith("# ")
            }.items()
        )

    def describe(self, name: str) -> DataFrame:
        """Return a table's catalog schema as rows of 1-based position, column name and data type."""
        columns = [
            (position, *column) for position, column in enumerate(self.columns(name), 1)
        ]
        return create_literal_dataframe(
            self.spark, columns, "position INT, column_name STRING, data_type STRING"
        )

    def details(self, name: str) -> dict[str, str]:
        """Return a table's extended metadata, such as ``Type``, ``Provider`` and ``Location``."""
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(name)}"
        ).collect()
        heading_index = [row.col_name for row in rows].index(
            "# Detailed Table Information"
        )
        return {row.col_name: row.data_type for row in rows[heading_index + 1 :]}

    def definition(self, name: str) -> str:
        """Return the DDL that recreates the table over the same files."""
        return self.spark.sql(f"SHOW CREATE TABLE {self._qualified(name)}").first()[0]

    def partitions(self, name: str) -> list[str]:
        """Return the registered partitions, such as ``year=2020``, or an empty list for an unpartitioned table."""
        if not self.is_partitioned(name):
            return []
        return [
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._qualified(name)}"
            ).collect()
        ]

    def is_partitioned(self, name: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE {self._qualified(name)}").collect()
        return any(row.col_name == "# Partition Information" for row in rows)

    def is_deprecated(self, name: str) -> bool:
        return self._properties(name).get(_DEPRECATED) == "true"

    def drop(self, name: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        self._require_external(name)
        self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def crawl(
        self, name: str, folder: str, schema: StructType | None = None
    ) -> CrawlResult:
        """Register a Parquet directory as a table, or sync an existing table with its files.

        A Spark job merges the schemas in all file footers, unless the caller passes ``schema``. No
        files are copied or modified. A table whose files are missing keeps its definition and is
        marked as deprecated until they reappear.
        """
        folder = filesystem.qualify_path(self.spark, folder)
        table_exists = self.has_table(name)
        if schema is None:
            if table_exists and not filesystem.has_data_files(self.spark, folder):
                return self.deprecate(name)
            schema = self.spark.read.parquet(folder, mergeSchema=True).schema

        old_columns = self.columns(name) if table_exists else []
        old_partitions = set(self.partitions(name)) if table_exists else set()
        if table_exists:
            self._update(name, folder, schema, old_columns)
        else:
            self._create(name, folder, schema)
        if self.is_partitioned(name):
            self.spark.sql(f"REPAIR TABLE {self._qualified(name)} SYNC PARTITIONS")
        return CrawlResult(
            created=not table_exists,
            added_columns=tuple(
                column for column in schema.names if column not in dict(old_columns)
            ),
            added_partitions=tuple(
                partition
                for partition in self.partitions(name)
                if partition not in old_partitions
            ),
        )

    def deprecate(self, name: str) -> CrawlResult:
        """Mark a table whose data is missing as deprecated. The next crawl that finds data clears the flag."""
        self._alter(name, f"SET TBLPROPERTIES ('{_DEPRECATED}' = 'true')")
        return CrawlResult(deprecated=True)

    def _create(self, name: str, folder: str, schema: StructType) -> None:
        partition_columns = ", ".join(
            map(_quote_identifier, self._partition_columns_in(folder))
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {quote_sql_literal(folder)}"
        )

    def _update(
        self,
        name: str,
        folder: str,
        schema: StructType,
        old_columns: list[tuple[str, str]],
    ) -> None:
        """Alter the table in place where Spark allows it, so it stays in the catalog. Otherwise recreate it."""
        self._require_external(name)
        new_types = {field.name: field.dataType.simpleString() for field in schema}
        has_breaking_change = any(
            new_types.get(column) != data_type for column, data_type in old_columns
        )
        location_changed = (
            filesystem.qualify_path(self.spark, self.details(name)["Location"])
            != folder
        )
        was_partitioned = self.is_partitioned(name)
        is_partitioned = bool(self._partition_columns_in(folder))
        if (
            has_breaking_change
            or was_partitioned != is_partitioned
            or (location_changed and is_partitioned)
        ):
            self._declare_again(name, folder, schema)
        else:
            if added_fields := StructType(
                [field for field in schema if field.name not in dict(old_columns)]
            ):
                self._alter(name, f"ADD COLUMNS ({added_fields.toNullable().toDDL()})")
            if location_changed:
                self._alter(name, f"SET LOCATION {quote_sql_literal(folder)}")
        self._alter(name, f"UNSET TBLPROPERTIES IF EXISTS ('{_DEPRECATED}')")

    def _declare_again(self, name: str, folder: str, schema: StructType) -> None:
        properties = self._properties(name)
        self.drop(name)
        self._create(name, folder, schema)
        for key, value in properties.items():
            self._alter(
                name,
                f"SET TBLPROPERTIES ({quote_sql_literal(key)} = {quote_sql_literal(value)})",
            )

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._qualified(name)} {clause}")
        self.refresh(name)

    def _partition_columns_in(self, folder: str) -> list[str]:
        subdirs = (filesystem.find_first_data_file(self.spark, folder) or "").split(
            "/"
        )[:-1]
        return [name.partition("=")[0] for name in subdirs if "=" in name]

    def _properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        )

    def _require_external(self, name: str) -> None:
        if self.details(name)["Type"] != "EXTERNAL":
            raise ValueError(
                f"{self.database}.{name} is not an external table, so it is left alone."
            )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
