"""Column expressions that extract nested fields from raw work records.

Dotted paths are preferred over lambdas because they support codegen and nested schema pruning,
so Spark reads only the referenced leaf columns from Parquet.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    lit,
)

from tarnhouse.functions.dates import parse_date

AUTHOR_SEPARATOR = ", "
INSTITUTION_SEPARATOR = "; "


def is_valid() -> Column:
    """Check whether a work passes cleaning: it needs a non-null (possibly empty) title and a valid date."""
    return col("title").isNotNull() & parse_date(col("publication_date")).isNotNull()


def is_open_access() -> Column:
    return col("open_access.is_oa").alias("is_open_access")


def open_access_status() -> Column:
    return col("open_access.oa_status").alias("open_access_status")


def authorship_names() -> Column:
    """Return the author name of each authorship, preserving order, duplicates and nulls."""
    return col("authorships.author.display_name")


def affiliations() -> Column:
    """Flatten the institutions of all authorships into one array, skipping null authorships and null arrays."""
    return flatten(array_compact("authorships.institutions"))


def author_names() -> Column:
    """Join the author names into a delimited string."""
    return array_join(authorship_names(), AUTHOR_SEPARATOR).alias("author_names")


def institution_names() -> Column:
    """Join the distinct institution names into a delimited string, in first-seen order.

    Return null if any authorship has a null institutions array, since the result would be incomplete.
    """
    names = flatten("authorships.institutions")["display_name"]
    return array_join(array_distinct(names), INSTITUTION_SEPARATOR).alias(
        "institution_names"
    )


def main_concept() -> Column:
    """Return the first concept, which is the work's broad field of study."""
    return get("concepts.display_name", 0).alias("concept")


def authors() -> Column:
    """Return the distinct author names."""
    return _distinct_non_null(authorship_names()).alias("authors")


def institutions() -> Column:
    """Return the distinct institution names."""
    return _distinct_non_null(affiliations()["display_name"]).alias("institutions")


def countries() -> Column:
    """Return the distinct country codes of all institutions, including unnamed ones."""
    return _distinct_non_null(affiliations()["country_code"]).alias("countries")


def concepts() -> Column:
    """Return the distinct concept names."""
    return _distinct_non_null(col("concepts.display_name")).alias("concepts")


def _distinct_non_null(values: Column) -> Column:
    return array_except(coalesce(values, array()), array(lit(None).cast("string")))
