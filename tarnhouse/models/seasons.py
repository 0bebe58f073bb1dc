"""Cluster traffic series by seasonal profile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, transform

from tarnhouse.functions.arrays import array_count, array_mean
from tarnhouse.models.kmeans import fit_centroids, nearest_centroid_index
from tarnhouse.operators.series import MONTHS, SERIES_KEY, monthly_totals_by_year
from tarnhouse.runtime.scratch import materialize

MIN_MONTHS = 36


def build_seasonal_profiles(crossings: DataFrame) -> DataFrame:
    """Return the ``profile`` of each series: its twelve monthly means, normalized to a mean of 1.

    A series needs at least ``MIN_MONTHS`` totals covering all twelve calendar months, and a positive mean.
    """
    monthly_means = array(*(avg(col("totals")[index]) for index in MONTHS))
    n_months = F.sum(array_count("totals"))
    series = (
        monthly_totals_by_year(crossings)
        .groupBy(*SERIES_KEY)
        .agg(n_months.alias("months"), monthly_means.alias("means"))
    )
    complete_series = series.filter(
        (col("months") >= MIN_MONTHS) & (array_count("means") == len(MONTHS))
    )
    eligible_series = complete_series.withColumn("level", array_mean("means")).filter(
        col("level") > 0
    )
    return eligible_series.select(
        *SERIES_KEY,
        "months",
        transform("means", lambda mean: mean / col("level")).alias("profile")
    )


def cluster_port_seasons(
    crossings: DataFrame, n_clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Assign each profiled series a ``cluster``, numbered from least to most seasonal.

    K-means can converge to a local minimum, so it runs ``starts`` times and the lowest-cost result is kept.
    If there are fewer distinct profiles than ``n_clusters``, each gets its own cluster.
    """
    points = materialize(
        build_seasonal_profiles(crossings).withColumnRenamed("profile", "point"),
        "profiles",
    )
    n_clusters = points.select("point").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return points.select(*SERIES_KEY, "months", lit(0).alias("cluster"))
    centroids = fit_centroids(points, SERIES_KEY, n_clusters, starts)
    sorted_centroids = centroids[np.argsort(centroids.std(axis=1), kind="stable")]
    return points.select(
        *SERIES_KEY, "months", nearest_centroid_index(sorted_centroids).alias("cluster")
    )
