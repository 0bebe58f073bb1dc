"""Apply late-arriving corrections to cleaned crossings.

Revisions are upserts: each replaces all rows with its port, state, measure and date, or is inserted if none match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, zeroifnull

from tarnhouse.operators.cleaning import clean_crossings
from tarnhouse.operators.relational import (
    join_null_safe,
    latest_per_key,
    filter_not_null,
    union_batches,
)
from tarnhouse.operators.reports import SUMMARY_KEY
from tarnhouse.operators.skew import join_skewed

REPORT_KEY = ("port_name", "state", "measure", "date")

_SUMMARY_METRICS = ("rows", "values", "total")
_REVISION_SUFFIXES = ("before", "after")


def get_latest_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Clean revisions with the same rules as the history and keep the latest upload per report key."""
    return _keep_latest_upload(clean_crossings(raw_revisions))


def with_null_revision_columns(history: DataFrame) -> DataFrame:
    """Add the two columns that mark revised rows to cleaned crossings, both set to null."""
    return history.withColumns(
        {
            "revision_id": lit(None).cast("bigint"),
            "uploaded_at": lit(None).cast("timestamp_ntz"),
        }
    )


def unmatched_history(
    target: DataFrame, latest_revisions: DataFrame, is_broadcast: bool = False
) -> DataFrame:
    """Return the unrevised rows of ``target`` that have no matching key in ``latest_revisions``."""
    history = target.filter(col("revision_id").isNull())
    revision_keys = latest_revisions.select(*REPORT_KEY)
    if is_broadcast:
        return join_null_safe(history, broadcast(revision_keys), REPORT_KEY, "anti")
    return join_skewed(history, revision_keys, REPORT_KEY, "anti")


def merge_latest_revisions(target: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the latest upload per report key across the incoming revisions and those already in ``target``.

    Ranking them together makes the merge idempotent and stops a late-arriving upload from overwriting a newer one.
    """
    return _keep_latest_upload(
        union_batches(filter_not_null(target, "revision_id"), latest_revisions)
    )


def revision_audit(history: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Report each revision's effect on the history: the row count and total it replaces, and the net ``change``."""
    replaced = (
        _replaced_history(history, latest_revisions)
        .groupBy(*REPORT_KEY)
        .agg(count("*").alias("replaced_rows"), F.sum("value").alias("old_total"))
    )
    return join_null_safe(latest_revisions, replaced, REPORT_KEY, "left").select(
        "revision_id",
        "uploaded_at",
        *REPORT_KEY,
        zeroifnull("replaced_rows").alias("replaced_rows"),
        "old_total",
        col("value").alias("new_value"),
        (zeroifnull("value") - zeroifnull("old_total")).alias("change"),
    )


def summarize_history(crossings: DataFrame) -> DataFrame:
    """Build an incrementally updatable chart summary, with each metric ``_before`` and ``_after`` revisions.

    ``values`` counts the non-null values, which distinguishes a total that has become null from a total of zero.
    """
    metrics = _aggregate_summary_metrics(crossings)
    columns = (
        col(name).alias(f"{name}_{suffix}")
        for suffix in _REVISION_SUFFIXES
        for name in _SUMMARY_METRICS
    )
    return metrics.select(*SUMMARY_KEY, *columns)


def revise_summary(
    summary: DataFrame, history: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Update the summary's ``_after`` metrics from the latest revision of every key revised so far.

    Only the revisions and the history rows they replace are aggregated. The update starts from the
    ``_before`` metrics, so a rerun does not double-count revisions.
    """
    replaced = _aggregate_summary_metrics(_replaced_history(history, latest_revisions))
    retractions = replaced.withColumns({name: -col(name) for name in _SUMMARY_METRICS})
    grouped = union_batches(
        summary, retractions, _aggregate_summary_metrics(latest_revisions)
    ).groupBy(*SUMMARY_KEY)
    revised = grouped.agg(
        *(
            zeroifnull(F.sum(f"{name}_before")).alias(f"{name}_before")
            for name in _SUMMARY_METRICS
        ),
        *(
            zeroifnull(F.sum(coalesce(f"{name}_before", name))).alias(f"{name}_after")
            for name in _SUMMARY_METRICS
        ),
    )
    totals = {
        f"total_{suffix}": when(col(f"values_{suffix}") > 0, col(f"total_{suffix}"))
        for suffix in _REVISION_SUFFIXES
    }
    return revised.withColumns(totals)


def _replaced_history(history: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    return join_skewed(
        history, latest_revisions.select(*REPORT_KEY), REPORT_KEY, "semi"
    )


def _keep_latest_upload(revisions: DataFrame) -> DataFrame:
    return latest_per_key(revisions, REPORT_KEY, ("uploaded_at", "revision_id"))


def _aggregate_summary_metrics(crossings: DataFrame) -> DataFrame:
    return crossings.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("rows"),
        count("value").alias("values"),
        F.sum("value").alias("total"),
    )
