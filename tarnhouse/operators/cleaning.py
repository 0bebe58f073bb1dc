"""Row-level cleaning rules. They need no shuffle and support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from tarnhouse.functions import work_fields
from tarnhouse.functions.dates import CROSSING_DATE_FORMATS, parse_date, parse_date_any
from tarnhouse.functions.numbers import narrow_to_int, to_int
from tarnhouse.operators.relational import filter_not_null, with_column_once


def clean_crossings(
    raw: DataFrame, date_formats: Sequence[str] = CROSSING_DATE_FORMATS
) -> DataFrame:
    """Parse raw crossing rows into typed columns.

    Rows with a missing port, a missing count or no parseable date are dropped. A count that is not a valid 32-bit
    integer is set to null and its row is kept. ``point_text`` is dropped because it duplicates the coordinates.
    All other columns, including unknown ones, pass through unchanged. Rows are not deduplicated.
    """
    complete = filter_not_null(raw, "port_name", "date_text", "value_text").drop(
        "point_text"
    )
    renamed = complete.withColumnsRenamed({"date_text": "date", "value_text": "value"})
    parsed = with_column_once(
        renamed, "date", parse_date_any(col("date").cast("string"), date_formats)
    )
    return filter_not_null(parsed, "date").withColumn(
        "value", to_int(col("value").cast("string"))
    )


def valid_works(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the works that have a title and a valid publication date.

    Before selection, ``id`` is renamed to ``work_id``, the date is parsed and the citation count is narrowed
    to a 32-bit integer.
    """
    complete = filter_not_null(raw, "title", "publication_date").withColumnRenamed(
        "id", "work_id"
    )
    typed_columns = {
        "publication_date": parse_date(col("publication_date")),
        "cited_by_count": narrow_to_int(col("cited_by_count")),
    }
    return filter_not_null(
        complete.withColumns(typed_columns), "publication_date"
    ).select(*columns)


def flat_work_columns() -> list[Column | str]:
    """Return the warehouse columns of a valid work, excluding its id."""
    return [
        "title",
        "publication_date",
        "cited_by_count",
        work_fields.is_open_access(),
        work_fields.open_access_status(),
        work_fields.author_names(),
        work_fields.institution_names(),
    ]


def clean_works(raw: DataFrame) -> DataFrame:
    """Flatten valid works into the warehouse's eight columns, keeping duplicates and works with a null id."""
    return valid_works(raw, "work_id", *flat_work_columns())


def primary_affiliation(raw: DataFrame) -> DataFrame:
    """Flatten valid works to their first author, that author's first institution, and its country."""
    institution = get(get("authorships.institutions", 0), 0)
    return valid_works(
        raw,
        "record_id",
        "work_id",
        "title",
        "publication_date",
        "cited_by_count",
        get(work_fields.authorship_names(), 0).alias("primary_author"),
        institution["display_name"].alias("primary_institution"),
        institution["country_code"].alias("country"),
    )
