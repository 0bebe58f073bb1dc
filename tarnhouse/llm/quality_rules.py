"""Quality filtering with two fixed base rules and an isolation forest that detects anomalous text statistics.

The forest is trained on the statistics of documents labelled good. The anomaly threshold is then
calibrated on both good and bad labelled documents to minimize misclassifications.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, floor, greatest, lit, xxhash64

from tarnhouse.llm.isolation_forest import IsolationForest, fit_isolation_forest
from tarnhouse.llm.labels import binary_labels
from tarnhouse.llm.rule_statistics import rule_statistics
from tarnhouse.runtime.scratch import materialize, release

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MAX_TRAINING_ROWS = 25_600

# Isolation forest features, as (numerator column, denominator column, noise tolerance).
RATIOS = (
    ("word_chars", "n_words", 0.2),
    ("n_symbols", "n_words", 0.02),
    ("n_dup_lines", "n_lines", 0.05),
    ("n_repeat_words", "n_words", 0.05),
    ("n_capitals", "word_chars", 0.02),
    ("n_digits", "word_chars", 0.05),
    ("n_punctuation", "n_words", 0.05),
    ("n_short_words", "n_words", 0.02),
)

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 1000

_SCORING_BATCH_SIZE = 512


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return each ``doc_id`` with its ``text`` statistics, ``anomaly`` score, and ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in repeated trigrams.
    Null and empty texts also fail. Other texts are kept if their anomaly score is below the ``threshold``.
    ``labels`` maps documents to a ``label``, where 1 is good. The forest is trained on at most ``max_rows`` good
    documents. Unless both classes are present in the labels, only the base rules apply.

    Every row is evaluated, including rows with null or duplicate ids, and identical texts get identical results.
    Other columns are ignored.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    stats_df = docs.select("doc_id", rule_statistics().alias("counts")).select(
        "doc_id", "counts.*"
    )
    stats_df = materialize(
        stats_df.withColumn("base_failed", base_failed), "statistics"
    )
    labelled_df = materialize(
        stats_df.filter(~col("base_failed")).join(binary_labels(labels), "doc_id"),
        "labelled",
    )

    good_df = labelled_df.filter("label = 1").select(
        xxhash64("doc_id").alias("draw"), _ratio_features().alias("ratios")
    )
    features = np.array(
        [row.ratios for row in good_df.orderBy("draw", "ratios").take(max_rows)]
    ).reshape(-1, len(RATIOS))
    anomaly_score = _anomaly_score(
        docs,
        fit_isolation_forest(features, np.array([noise for _, _, noise in RATIOS])),
    )
    threshold = calibrate_threshold(labelled_df.withColumn("anomaly", anomaly_score))
    release(labelled_df)
    scored_df = stats_df.withColumns(
        {"anomaly": anomaly_score, "threshold": lit(threshold)}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < threshold)
    )


def calibrate_threshold(scored_df: DataFrame) -> float:
    """Return the ``anomaly`` rejection threshold with the fewest errors against ``label``, or the middle one if tied."""
    histogram = scored_df.groupBy(
        floor(col("anomaly") * THRESHOLD_STEPS).alias("step"), "label"
    ).count()
    bad_counts, good_counts = counts = np.zeros((2, THRESHOLD_STEPS + 1))
    for step, label, count in histogram.collect():
        counts[label, step] = count
    if not bad_counts.any() or not good_counts.any():
        return float("inf")
    errors = np.append(0, np.cumsum(bad_counts - good_counts))
    best_steps = np.flatnonzero(errors == errors.min())
    return int(best_steps[len(best_steps) // 2]) / THRESHOLD_STEPS


def _ratio_features() -> Column:
    return array(
        *(col(count) / greatest(col(total), lit(1)) for count, total, _ in RATIOS)
    )


def _anomaly_score(docs: DataFrame, forest: IsolationForest) -> Column:
    forest_bc = docs.sparkSession.sparkContext.broadcast(vars(forest))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = IsolationForest(**forest_bc.value)
        for ratios in batches:
            features = ratios.flatten().to_numpy().reshape(-1, len(RATIOS))
            for start in range(0, len(features), _SCORING_BATCH_SIZE):
                yield pa.array(
                    model.anomaly(features[start : start + _SCORING_BATCH_SIZE])
                )

    return arrow_udf(score_batches, "DOUBLE")(_ratio_features())
