"""Operators for CSV files stored as rows of ``file_name``, ``line_no`` and ``line_text``. Blank lines are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tarnhouse.functions.csv_text import header_cells
from tarnhouse.functions.json_text import is_blank
from tarnhouse.operators.skew import HotKeys


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the line number (``header_no``), text (``header``) and fields (``names``) of each file's first line."""
    lines_by_file = _drop_blank_lines(lines).groupBy("file_name")
    headers = lines_by_file.agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    return headers.withColumn("names", header_cells(col("header")))


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines joined to their file's header. The skew-aware join spreads large files across tasks."""
    joined = HotKeys.of(lines, "file_name").join(_drop_blank_lines(lines), headers)
    return joined.filter(col("line_no") > col("header_no"))


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(col("line_text")))
