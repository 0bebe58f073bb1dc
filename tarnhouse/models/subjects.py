"""Predict a work's main subject from the words in its title.

The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance: a title is
assigned the subject whose complement gives its words the lowest likelihood. Training only counts words, so it
takes one pass and is independent of row order. The counts are stored in a table and joined to the titles for
scoring, so there is no limit on vocabulary size or the number of subjects.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)

from tarnhouse.functions import work_fields
from tarnhouse.operators.skew import join_skewed
from tarnhouse.operators.work_versions import current_works
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics

# Evidence is summed as fixed-point integers so that row order cannot change a prediction.
_FIXED_POINT_SCALE = 2**30


def tag_work_concepts(raw: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled works published before ``cutoff`` and return a ``predicted_concept`` for all others.

    Candidates are the subjects that co-occur with any of the title's words in the training set. A title with
    no in-vocabulary words falls back to the most frequent subject.
    """
    words = array_distinct(
        regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    is_training = col("concept").isNotNull() & (col("publication_date") < cutoff)
    works = current_works(raw, "publication_date", work_fields.main_concept(), "title")
    works = materialize(
        works.select(
            "work_id", "concept", words.alias("words"), is_training.alias("trains")
        ),
        "titles",
    )
    training = works.filter("trains")
    to_score = works.filter(~col("trains"))

    matched_words = join_skewed(
        to_score.select("work_id", explode("words").alias("word")),
        _compute_word_weights(training),
        ["word"],
    )
    candidates = matched_words.groupBy("work_id", "subject", "per_word").agg(
        F.sum("evidence").alias("evidence"), count_if("is_first").alias("first_met")
    )
    known_word_count = F.sum("first_met").over(Window.partitionBy("work_id"))
    candidates = candidates.withColumn(
        "score",
        col("evidence") / _FIXED_POINT_SCALE + known_word_count * col("per_word"),
    )
    best_subjects = candidates.groupBy("work_id").agg(
        max_by("subject", struct("score", "subject")).alias("subject")
    )

    majority_class = (
        training.groupBy("concept")
        .count()
        .agg(max_by("concept", struct("count", "concept")))
        .scalar()
    )
    predicted = coalesce("subject", majority_class).alias("predicted_concept")
    return to_score.join(best_subjects, "work_id", "left").select(
        "work_id", "concept", predicted
    )


def _compute_word_weights(training: DataFrame) -> DataFrame:
    """Return the weights of each observed (``word``, ``subject``) pair.

    ``evidence`` is the log ratio of the word's smoothed count overall to its smoothed count in all other
    subjects, and ``per_word`` is the log of the smoothed total word count of all other subjects.
    ``is_first`` flags one row per word, for counting distinct words.
    """
    pairs = training.select(
        col("concept").alias("subject"), explode("words").alias("word")
    )
    # Each window partition has at most one row per subject, regardless of word frequency.
    word_window = Window.partitionBy("word")
    count = col("count")
    word_total = F.sum(count).over(word_window)
    counts = pairs.groupBy("word", "subject").count()
    counts = counts.withColumns(
        {
            "evidence": floor(
                log((word_total + 1) / (word_total - count + 1)) * _FIXED_POINT_SCALE
            ),
            "is_first": col("subject") == F.min("subject").over(word_window),
        }
    )
    counts, metrics = materialize_with_metrics(
        counts, "word-counts", smoothed=F.sum(count) + count_if("is_first")
    )
    subjects = counts.groupBy("subject").agg(
        log((metrics["smoothed"] or 0) - F.sum(count)).alias("per_word")
    )
    return join_skewed(counts, subjects, ["subject"])
