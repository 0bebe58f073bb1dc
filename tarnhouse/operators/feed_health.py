"""Completeness, novelty and lateness metrics for the works feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    try_divide,
)

from tarnhouse.functions import work_fields
from tarnhouse.functions.dates import SECONDS_PER_DAY, epoch_seconds
from tarnhouse.operators.paging import DEFAULT_INGEST_RULES, IngestRules, ingested_works
from tarnhouse.operators.relational import filter_not_null
from tarnhouse.operators.skew import assign_range_blocks
from tarnhouse.runtime.scratch import materialize

# In seconds, from zero to two months.
WATERMARK_DELAYS = (
    0,
    60,
    300,
    3600,
    *(days * SECONDS_PER_DAY for days in (1, 7, 31, 62)),
)


def work_field_coverage(raw_works: DataFrame) -> DataFrame:
    """Count, per ingest date, the records missing each field and those that lose institutions when flattened."""
    has_institution = array_max(work_fields.affiliations()["display_name"]).isNotNull()
    missing_conditions = {
        "no_id": col("id").isNull(),
        "no_title": col("title").isNull(),
        "no_doi": col("doi").isNull(),
        "no_access_flag": work_fields.is_open_access().isNull(),
        "no_authors": array_max(work_fields.authorship_names()).isNull(),
        "no_institutions": ~has_institution,
        "institutions_lost": flatten("authorships.institutions").isNull()
        & has_institution,
    }
    return raw_works.groupBy(to_date("ingest_ts").alias("ingest_date")).agg(
        count("*").alias("records"),
        *(
            count_if(condition).alias(name)
            for name, condition in missing_conditions.items()
        )
    )


def refetch_rate_by_day(raw_works: DataFrame) -> DataFrame:
    """Compute, per ingest date, the number of new works and the share of fetches that returned known works."""
    works_with_id = raw_works.filter(col("id").isNotNull())
    work_days = works_with_id.groupBy(
        "id", to_date("ingest_ts").alias("ingest_date")
    ).agg(count("*").alias("deliveries"), count_distinct("record_id").alias("fetches"))
    # Each window partition has one row per day, regardless of how often the work is fetched.
    is_new = col("ingest_date") == F.min("ingest_date").over(Window.partitionBy("id"))
    daily_counts = (
        work_days.withColumn("is_new", is_new)
        .groupBy("ingest_date")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("fetches").alias("fetches"),
            count("*").alias("works"),
            count_if("is_new").alias("new_works"),
        )
    )
    return daily_counts.withColumn(
        "refetch_rate", (col("fetches") - col("new_works")) / col("fetches")
    )


def ingest_run_novelty(
    runs: DataFrame, pages: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Count the records each run ingested and how many were works that no earlier run had ingested.

    Each run paginates from the first page, so a low ``new_share`` means that known works are using up its cap.
    """
    ingested = ingested_works(
        runs, pages, rules, "id STRING, publication_date STRING"
    ).select("run_id", "id")
    ingested = materialize(ingested, "taken-works")
    run_starts = runs.select("run_id", "started_at")
    first_run = min_by("run_id", struct("started_at", "run_id")).alias("run_id")
    first_seen = (
        filter_not_null(ingested, "id")
        .join(run_starts, "run_id")
        .groupBy("id")
        .agg(first_run)
    )

    counts = (
        run_starts.join(
            ingested.groupBy("run_id").agg(count("*").alias("records_ingested")),
            "run_id",
            "left",
        )
        .join(
            first_seen.groupBy("run_id").agg(count("*").alias("new_works")),
            "run_id",
            "left",
        )
        .fillna(0)
    )
    return counts.withColumn("new_share", try_divide("new_works", "records_ingested"))


def feed_lateness(
    raw_works: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count the late records that a watermark could drop for each of the ``delays``.

    A record's lateness is how far its ``ingest_ts`` lags the latest timestamp delivered before it. This
    running maximum is computed per range block and seeded with the maximum of the preceding blocks.
    """
    records = assign_range_blocks(
        raw_works.select("record_id", "ingest_ts").distinct(), "record_id"
    )
    blocks = records.groupBy("block").agg(F.max("ingest_ts").alias("newest"))
    # This unpartitioned window has only one row per block.
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima = blocks.select(
        "block", F.max("newest").over(preceding_window).alias("opening")
    )
    block_running_max = F.max("ingest_ts").over(
        Window.partitionBy("block").orderBy("record_id")
    )
    lag = epoch_seconds(greatest("opening", block_running_max)) - epoch_seconds(
        col("ingest_ts")
    )
    lags = records.join(preceding_maxima, "block").select(lag.alias("lag"))

    delay_results = (
        struct(
            lit(delay).cast("bigint").alias("delay_seconds"),
            count_if(col("lag") > delay).alias("late_records"),
            count("*").alias("records"),
        )
        for delay in delays
    )
    counts = lags.agg(array(*delay_results).alias("outcomes")).select(
        inline("outcomes")
    )
    return counts.withColumn("late_share", try_divide("late_records", "records"))
