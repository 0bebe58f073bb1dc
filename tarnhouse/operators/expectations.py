"""Data quality expectations for cleaned rows. Cleaning does not enforce them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    try_divide,
)

from tarnhouse.functions.places import is_plausible_position


def crossing_expectations() -> dict[str, Column]:
    """Return the expectations for cleaned crossings, keyed by rule name."""
    return {
        "count_is_readable": col("value").isNotNull(),
        "count_is_not_negative": col("value") >= 0,
        "port_name_is_unpadded": col("port_name") == trim("port_name"),
        "state_is_known": col("state").isNotNull(),
        "border_is_known": col("border").isNotNull(),
        "measure_is_known": col("measure").isNotNull(),
        "position_is_plausible": is_plausible_position(
            col("latitude"), col("longitude")
        ),
    }


def work_expectations() -> dict[str, Column]:
    """Return the expectations for cleaned works, keyed by rule name."""
    return {
        "id_is_known": col("work_id").isNotNull(),
        "title_is_not_blank": trim("title") != "",
        "citations_are_known": col("cited_by_count").isNotNull(),
        "citations_are_not_negative": col("cited_by_count") >= 0,
        "access_flag_fits_status": col("is_open_access")
        == (col("open_access_status") != "closed"),
        "authors_are_known": coalesce(col("author_names") != "", lit(False)),
    }


def evaluate_expectations(
    df: DataFrame, expectations: Mapping[str, Column]
) -> DataFrame:
    """Count the checked and failed rows for each ``rule``, evaluating all rules in a single pass.

    As with a SQL check constraint, a row for which a rule evaluates to null is not a failure.
    """
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            count(condition).alias("checked_rows"),
            count_if(~condition).alias("failed_rows"),
        )
        for rule, condition in expectations.items()
    )
    counts = df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))
    return counts.withColumn("failed_share", try_divide("failed_rows", "checked_rows"))
