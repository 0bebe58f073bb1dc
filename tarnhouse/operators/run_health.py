"""Data lake health metrics derived from the audit log and the ingest run history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tarnhouse.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    from_epoch_seconds,
    parse_utc_timestamp,
)
from tarnhouse.functions.numbers import is_full_match
from tarnhouse.operators.relational import filter_not_null
from tarnhouse.operators.skew import HotKeys
from tarnhouse.runtime.scratch import materialize
from tarnhouse.schemas import SUCCESS

SOURCE_KEY = ["job_id", "source_file"]


def deduplicate_runs(audit_log: DataFrame) -> DataFrame:
    """Deduplicate logged runs and add the ``ended`` timestamp and ``succeeded`` flag."""
    return _with_outcome(audit_log.distinct())


def run_log_daily_health(audit_log: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, processed and cleaned records, and durations per job and day."""
    processed = col("records_processed")
    cleaned = col("records_cleaned")
    has_valid_counts = col("succeeded") & processed.isNotNull() & cleaned.isNotNull()
    raw_duration = col("processing_duration_seconds")
    duration_seconds = when(
        is_full_match(raw_duration, r"\d+(\.\d+)?"), raw_duration
    ).cast("double")
    daily_runs = deduplicate_runs(audit_log).groupBy(
        "job_id", to_date("ended").alias("run_date")
    )
    total_processed, total_cleaned = (
        F.sum(when(has_valid_counts, c).otherwise(0)) for c in (processed, cleaned)
    )
    return daily_runs.agg(
        count("*").alias("runs"),
        count_if(~col("succeeded")).alias("failed_runs"),
        total_processed.alias("records_processed"),
        total_cleaned.alias("records_cleaned"),
        try_divide(total_processed - total_cleaned, total_processed).alias("loss_rate"),
        avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def latest_run_per_source(audit_log: DataFrame) -> DataFrame:
    """Return the last run, last success, failures since that success and staleness per job and source.

    Staleness is measured against the latest run in the whole log, not against the wall clock.
    """
    runs = _with_outcome(audit_log)
    ended = col("ended")
    last_success = col("last_success")
    sources = runs.groupBy(*SOURCE_KEY).agg(
        F.max(ended).alias("last_run"),
        F.max(when(col("succeeded"), ended)).alias("last_success"),
    )
    sources = materialize(sources, "sources")
    # Duplicates do not affect the max timestamps, so only failed runs are shuffled for deduplication.
    failed_runs = runs.filter(~col("succeeded"))
    joined = HotKeys.of(failed_runs, *SOURCE_KEY).join(failed_runs.distinct(), sources)
    failure_counts = (
        joined.filter(last_success.isNull() | (ended > last_success))
        .groupBy(*SOURCE_KEY)
        .count()
    )

    staleness = epoch_seconds(sources.agg(F.max("last_run")).scalar()) - epoch_seconds(
        last_success
    )
    return sources.join(failure_counts, SOURCE_KEY, "left").select(
        *sources.columns,
        zeroifnull("count").alias("failures_since"),
        staleness.cast("bigint").alias("stale_seconds")
    )


def detect_row_loss(
    audit_log: DataFrame, lookback_days: int = 7, threshold_ratio: float = 0.9
) -> DataFrame:
    """Find successful runs whose row retention rate is below ``threshold_ratio`` times their source's baseline.

    The baseline covers the preceding ``lookback_days``. Runs are summed per second and bucketed into periods of
    that length. Each period is windowed together with the previous one, spreading a busy source over many tasks.
    """
    lookback_seconds = lookback_days * SECONDS_PER_DAY
    runs = filter_not_null(deduplicate_runs(audit_log), "records_cleaned").filter(
        col("succeeded") & (col("records_processed") > 0)
    )
    runs = runs.withColumn("second", epoch_seconds(col("ended")).cast("bigint"))
    per_second = runs.groupBy(*SOURCE_KEY, "second").agg(
        F.sum("records_processed").alias("read"), F.sum("records_cleaned").alias("kept")
    )
    run_period = floor(col("second") / lookback_seconds)
    period_window = Window.partitionBy(*SOURCE_KEY, "period").orderBy("second")

    def trailing_sum(column: str) -> Column:
        # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
        sum_before_current, sum_before_lookback = (
            zeroifnull(
                F.sum(column).over(
                    period_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, lookback_seconds + 1)
        )
        return sum_before_current - sum_before_lookback

    baseline = (
        per_second.withColumn("period", explode(array(run_period, run_period + 1)))
        .withColumn(
            "usual_share", try_divide(trailing_sum("kept"), trailing_sum("read"))
        )
        .filter(col("period") == run_period)
    )
    retention_rate = col("records_cleaned") / col("records_processed")
    runs_with_baseline = runs.join(baseline, [*SOURCE_KEY, "second"]).select(
        *SOURCE_KEY,
        "run_timestamp",
        "records_processed",
        "records_cleaned",
        retention_rate.alias("kept_share"),
        "usual_share"
    )
    return runs_with_baseline.filter(
        col("kept_share") < threshold_ratio * col("usual_share")
    )


def missed_ingest_hours(ingest_runs: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours with no scheduled run, and count the unscheduled runs started in each."""
    is_scheduled = col("started_by") == "schedule"
    hourly = ingest_runs.groupBy(
        floor(epoch_seconds(col("started_at")) / 3600).cast("bigint").alias("hour")
    ).agg(
        bool_or(is_scheduled).alias("covered"), count_if(~is_scheduled).alias("others")
    )
    # An unpartitioned window is safe: one row per hour is under 9,000 rows a year, regardless of run volume.
    hour_window = Window.orderBy("hour")
    covered_hours = hourly.withColumn(
        "others_so_far", F.sum("others").over(hour_window)
    ).filter("covered")
    lagged = covered_hours.withColumns(
        {
            "before": lag("hour").over(hour_window),
            "others_before": lag("others_so_far").over(hour_window),
        }
    )
    gaps = lagged.select(
        from_epoch_seconds((col("before") + 1) * 3600).alias("first_hour"),
        from_epoch_seconds((col("hour") - 1) * 3600).alias("last_hour"),
        (col("hour") - col("before") - 1).alias("missed_hours"),
        (col("others_so_far") - col("others") - col("others_before")).alias(
            "other_runs"
        ),
    )
    return gaps.filter(col("missed_hours") > 0)


def _with_outcome(audit_log: DataFrame) -> DataFrame:
    outcome_columns = {
        "ended": parse_utc_timestamp(col("run_timestamp")),
        "succeeded": col("status") == SUCCESS,
    }
    return filter_not_null(audit_log.withColumns(outcome_columns), "ended")
