"""Identify the records that cleaning would drop or null out, and why, to prevent silent data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from tarnhouse.functions.csv_text import count_csv_fields
from tarnhouse.functions.dates import (
    CROSSING_DATE_FORMATS,
    SHORT_MONTH,
    parse_date,
    parse_date_any,
    normalize_date_string,
)
from tarnhouse.functions.json_text import parse_json_object, is_blank
from tarnhouse.functions.numbers import to_int, strip_thousands_separators
from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.operators.csv_lines import extract_data_lines, extract_file_headers
from tarnhouse.operators.relational import filter_not_null, with_column_once
from tarnhouse.runtime.scratch import materialize


def find_invalid_crossings(
    raw: DataFrame, date_formats: Sequence[str] = CROSSING_DATE_FORMATS
) -> DataFrame:
    """Return invalid raw rows with all columns, the first failure ``reason``, and whether cleaning ``dropped`` them."""
    reason = (
        when(col("port_name").isNull(), "missing_port")
        .when(col("date_text").isNull(), "missing_date")
        .when(col("value_text").isNull(), "missing_value")
        .when(parse_date_any(col("date_text"), date_formats).isNull(), "bad_date")
        .when(to_int(col("value_text")).isNull(), "bad_value")
    )
    invalid_crossings = filter_not_null(raw.withColumn("reason", reason), "reason")
    return invalid_crossings.withColumn("dropped", col("reason") != "bad_value")


def recover_crossings(invalid_crossings: DataFrame) -> DataFrame:
    """Clean and return the rows from :func:`find_invalid_crossings` whose date and count parse leniently.

    Only unambiguous variations are accepted: padding, a time of day, single-digit days and months,
    abbreviated month names and thousands separators. Each row keeps its ``reason`` and ``dropped``.
    """
    normalized_columns = {
        "date_text": normalize_date_string(col("date_text")),
        "value_text": strip_thousands_separators(col("value_text")),
    }
    return filter_not_null(
        clean_crossings(
            invalid_crossings.withColumns(normalized_columns),
            (*CROSSING_DATE_FORMATS, SHORT_MONTH),
        ),
        "value",
    )


def find_malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that repeat the header or differ from it in field count, with both counts and a ``reason``.

    Loading silently pads short lines and truncates long ones, even though an extra comma shifts all later fields.
    """
    field_count = col("cells")
    expected_count = array_size("names")
    reason = (
        when(col("line_text") == col("header"), "repeated_header")
        .when(field_count < expected_count, "too_few_cells")
        .when(field_count > expected_count, "too_many_cells")
    )
    data_lines = extract_data_lines(
        lines, materialize(extract_file_headers(lines), "csv-headers")
    )
    lines_with_counts = with_column_once(
        data_lines, "cells", count_csv_fields(col("line_text"))
    )
    checked_lines = lines_with_counts.select(
        *lines.columns,
        field_count,
        expected_count.alias("header_cells"),
        reason.alias("reason")
    )
    return filter_not_null(checked_lines, "reason")


def find_rejected_work_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank landed lines that yield no cleaned work, each with its first failure ``reason``."""
    text = col("line_text")
    work = parse_json_object(text, "title STRING, publication_date STRING")
    reason = (
        when(col("work").isNull(), "malformed")
        .when(col("work.title").isNull(), "missing_title")
        .when(col("work.publication_date").isNull(), "missing_date")
        .when(parse_date(col("work.publication_date")).isNull(), "bad_date")
    )
    decoded = with_column_once(lines.filter(~is_blank(text)), "work", work)
    return filter_not_null(decoded.withColumn("reason", reason), "reason").drop("work")
