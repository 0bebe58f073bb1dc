"""Operators that deduplicate repeated fetches of a work into its current state and change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tarnhouse.functions.dates import SECONDS_PER_DAY, epoch_seconds, in_lookback
from tarnhouse.functions.work_fields import open_access_status
from tarnhouse.operators.cleaning import flat_work_columns, valid_works
from tarnhouse.operators.relational import latest_per_key, filter_not_null
from tarnhouse.operators.skew import HotKeys
from tarnhouse.operators.stretches import number_islands, number_islands_in_blocks

FETCH_ORDER = ("ingest_ts", "record_id")

# A change in any of these columns starts a new version of a work.
TRACKED_COLUMNS = ("title", "cited_by_count", "open_access_status")


def valid_fetches(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``work_id``, ``record_id``, ``ingest_ts`` and the given columns from valid records with a work ID."""
    return filter_not_null(
        valid_works(raw, "work_id", "record_id", "ingest_ts", *columns), "work_id"
    )


def last_fetches(fetched: DataFrame) -> DataFrame:
    """Return the latest fetch of each work."""
    return latest_per_key(fetched, ["work_id"], FETCH_ORDER)


def current_works(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``work_id`` and the given columns from each work's latest fetch, pruning columns before the shuffle."""
    return last_fetches(valid_fetches(raw, *columns)).drop(*FETCH_ORDER)


def work_states(raw: DataFrame) -> DataFrame:
    """Flatten fetches into the schema expected by :func:`merge_work_states`."""
    return valid_fetches(
        raw, *flat_work_columns(), col("ingest_ts").alias("first_seen")
    )


def merge_work_states(states: DataFrame) -> DataFrame:
    """Return each work's latest fetch and earliest ``first_seen``, regardless of input order or duplicates."""
    return latest_per_key(
        states, ["work_id"], FETCH_ORDER, first_seen=F.min("first_seen")
    )


def recent_works(raw: DataFrame, days: int = 30) -> DataFrame:
    """Return current works published in the ``days`` up to the latest ingest date, with their age in days."""
    as_of = raw.agg(to_date(F.max("ingest_ts"))).scalar()
    age = datediff(as_of, "publication_date").alias("age_days")
    # A fetch outside the lookback window can still be a work's latest, but its details need not be shuffled.
    in_window = in_lookback(col("publication_date"), as_of, days)
    details = when(
        in_window, struct("title", "publication_date", "cited_by_count", age)
    ).alias("details")
    return filter_not_null(current_works(raw, details), "details").select(
        "work_id", "details.*"
    )


def work_change_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each work's title, citation count and open access status.

    Most works need a single shuffle. Only hot keys, with too many fetches for one task, use the slower block-wise path.
    """
    fetches = valid_fetches(raw, "title", "cited_by_count", open_access_status())
    hot_keys = HotKeys.of(
        filter_not_null(raw, "id").withColumnRenamed("id", "work_id"), "work_id"
    )
    regular, skewed = hot_keys.split(fetches)
    history = _build_version_intervals(
        number_islands(
            regular.repartition("work_id").distinct(),
            ["work_id"],
            FETCH_ORDER,
            TRACKED_COLUMNS,
        )
    )
    if not hot_keys:
        return history
    return history.union(
        _build_version_intervals(
            number_islands_in_blocks(
                skewed.distinct(), ["work_id"], FETCH_ORDER, TRACKED_COLUMNS
            )
        )
    )


def citation_growth(raw: DataFrame) -> DataFrame:
    """Compute each work's total and per-day citation gain between its first and last fetch."""
    citation_counts = filter_not_null(
        valid_fetches(raw, "cited_by_count"), "cited_by_count"
    ).distinct()
    fetch = struct(*FETCH_ORDER, "cited_by_count")
    fetch_bounds = citation_counts.groupBy("work_id").agg(
        count("*").alias("fetches"),
        F.min(fetch).alias("first"),
        F.max(fetch).alias("last"),
    )
    gain = col("last.cited_by_count").cast("bigint") - col("first.cited_by_count")
    elapsed_seconds = epoch_seconds(col("last.ingest_ts")) - epoch_seconds(
        col("first.ingest_ts")
    )
    return fetch_bounds.filter(elapsed_seconds > 0).select(
        "work_id",
        "fetches",
        col("first.cited_by_count").alias("first_count"),
        col("last.cited_by_count").alias("last_count"),
        gain.alias("gain"),
        (gain / (elapsed_seconds.cast("double") / SECONDS_PER_DAY)).alias(
            "gain_per_day"
        ),
    )


def _build_version_intervals(numbered_fetches: DataFrame) -> DataFrame:
    """Return one row per island of unchanged fetches, valid from its first fetch to the start of the next island."""
    # Explode each fetch into its own version and the previous one to get valid_to without a window or self-join.
    version = explode(sequence(greatest(col("stretch") - 1, lit(1)), "stretch"))
    in_version = col("version") == col("stretch")
    versions = (
        numbered_fetches.withColumn("version", version)
        .groupBy("work_id", "version")
        .agg(
            *(
                F.max(when(in_version, col(column))).alias(column)
                for column in TRACKED_COLUMNS
            ),
            F.min(when(in_version, col("ingest_ts"))).alias("valid_from"),
            F.min(when(~in_version, col("ingest_ts"))).alias("valid_to"),
            count_if(in_version).alias("fetches"),
        )
    )
    return versions.withColumn("version", col("version").cast("int"))
