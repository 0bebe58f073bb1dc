"""Helpers for splitting CSV lines into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Fields may be double-quoted, embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def positional_schema(width: int) -> str:
    """Build a DDL schema of ``width`` string columns, for files whose columns are only known from their header."""
    return ", ".join(f"cell_{index} STRING" for index in range(width))


def count_csv_fields(line: Column) -> Column:
    """Count the fields in a CSV line. Quoted commas are not treated as delimiters."""
    return regexp_count(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))


def header_cells(line: Column) -> Column:
    """Split a header line with any number of columns into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(fields, unquote)
