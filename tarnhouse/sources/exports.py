"""Export query results for use outside the lake. Each export gets a new directory, and earlier exports are retained."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct

from tarnhouse.functions.csv_text import CSV_DIALECT
from tarnhouse.functions.json_text import encode_object
from tarnhouse.runtime import filesystem
from tarnhouse.sources.json_lines import append_json_lines

_SUCCESS_MARKER = "_EXPORTED"


def export_csv(df: DataFrame, root: str) -> str:
    """Write a DataFrame as CSV with a header and return the output directory.

    Row order is preserved: a small result is one file, and a large one spans several files in filename order.
    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    folder = posixpath.join(root, filesystem.unique_name())
    df.write.options(**CSV_DIALECT).csv(folder, header=True)
    return _mark_complete(df.sparkSession, folder)


def export_documents(df: DataFrame, key_columns: Sequence[str], root: str) -> str:
    """Write each row as a JSON line with ``document_id`` and ``document``, and return the output directory.

    The ID is a hash of ``key_columns`` only, so loading a later export into a search index
    overwrites the matching documents from an earlier one.
    """
    folder = posixpath.join(root, filesystem.unique_name())
    documents_df = df.select(
        sha2(encode_object(*key_columns), 256).alias("document_id"),
        struct(*df.columns).alias("document"),
    )
    append_json_lines(documents_df, folder)
    return _mark_complete(df.sparkSession, folder)


def list_completed_exports(spark: SparkSession, root: str) -> list[str]:
    """Return the export directories that have a success marker, oldest first."""
    folders = (
        posixpath.join(root, name)
        for name in filesystem.list_visible_names(spark, root)
    )
    return [
        folder
        for folder in folders
        if filesystem.exists(spark, posixpath.join(folder, _SUCCESS_MARKER))
    ]


def _mark_complete(spark: SparkSession, folder: str) -> str:
    filesystem.create_small_file(spark, posixpath.join(folder, _SUCCESS_MARKER), "")
    return folder
