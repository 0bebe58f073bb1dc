"""Approximate aggregations using fixed-size sketches: the input is scanned once and only sketches are shuffled.

Every task builds a sketch per group. On a large table there are too many for one task to merge, so they
are merged in two stages, first within salt buckets (``lane``) of adjacent partitions.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tarnhouse.functions import work_fields
from tarnhouse.operators.relational import filter_not_null

# 2^14 HyperLogLog buckets take 16 kB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size takes about 100 kB and has a rank error within 0.1%.
KLL_SIZE = 4_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

TASKS_PER_LANE = 512


def daily_sketches(raw_works: DataFrame) -> DataFrame:
    """Return the record count and HLL sketches of work ids and author names per ingestion ``day``."""
    authors = raw_works.select(
        to_date("ingest_ts").alias("day"),
        "id",
        posexplode_outer(work_fields.authorship_names()),
    )
    is_first_position = zeroifnull("pos") == 0
    partial_sketches = _group_by_salted_key(authors, "day").agg(
        count_if(is_first_position).alias("records"),
        _hll_sketch(when(is_first_position, col("id"))).alias("works"),
        _hll_sketch(col("col")).alias("authors"),
    )
    return partial_sketches.groupBy("day").agg(
        F.sum("records").alias("records"),
        *(hll_union_agg(name).alias(name) for name in ("works", "authors")),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, monthly and all-time approximate distinct counts."""
    starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*_estimate_columns())
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into one estimate for an inclusive date range, without rescanning the feed."""
    return sketches.filter(col("day").between(start_date, end_date)).agg(
        *_estimate_columns()
    )


def crossing_quantiles(crossings: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of crossing counts per border and measure.

    Each quantile is an observed value. The KLL sketch is randomized, so results may vary slightly between runs.
    """
    counts = filter_not_null(crossings.select("border", "measure", "value"), "value")
    partial_sketches = _group_by_salted_key(counts, "border", "measure").agg(
        kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch")
    )
    merged = partial_sketches.groupBy("border", "measure").agg(
        kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("int").alias(name)
        for name, rank in QUANTILES.items()
    )
    return merged.select(
        "border",
        "measure",
        kll_sketch_get_n_bigint("sketch").alias("value_count"),
        *quantiles,
    )


def frequent_institutions(raw_works: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all institutions with at least ``min_share`` of the mentions, and none with under half that share.

    The frequent-items sketch has an error of at most 3.5 / num_counters of all mentions. It is sized to
    keep that error within a fifth of ``min_share``, and the threshold is halfway between the two bounds.
    """
    mentions = filter_not_null(
        raw_works.select(
            explode(work_fields.affiliations()["display_name"]).alias("name")
        ),
        "name",
    )
    max_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(3.5 * 5 / min_share)
    partial_sketches = _group_by_salted_key(mentions).agg(
        expr(f"approx_top_k_accumulate(name, {num_counters})").alias("sketch"),
        count("*").alias("mentions"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    estimates = merged.select(
        inline(top_items).alias("institution_name", "approx_mentions"), "total_mentions"
    )
    return estimates.filter(
        col("approx_mentions") >= 0.75 * min_share * col("total_mentions")
    )


def _group_by_salted_key(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lane", floor(spark_partition_id() / TASKS_PER_LANE)).groupBy(
        *keys, "lane"
    )


def _hll_sketch(text: Column) -> Column:
    # The sketch ignores empty strings, so add a prefix to have them counted. Nulls stay null.
    return hll_sketch_agg(concat(lit("."), text), HLL_PRECISION)


def _estimate_columns() -> list[Column]:
    return [
        zeroifnull(F.sum("records")).alias("records"),
        hll_sketch_estimate(hll_union_agg("works")).alias("approx_works"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    ]
