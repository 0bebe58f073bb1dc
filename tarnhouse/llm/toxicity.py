"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Training runs in three steps on a labelled sample. Words and stems that are far more frequent in toxic texts form
the lexicon. Fuzzy matches that mostly occur in clean texts are allowlisted as ordinary words. A logistic regression
then predicts the label from a text's total hit weight (:mod:`tarnhouse.llm.abuse_evidence`) and its length.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
)

from tarnhouse.llm.abuse_evidence import WORD_PATTERN, TermScanner
from tarnhouse.llm.labels import sample_labelled_docs
from tarnhouse.llm.lexicon import SUFFIX_WILDCARD
from tarnhouse.llm.texts import WorkerSingleton, chunk_ranges, apply_text_udf
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics, release

MAX_TRAINING_ROWS = 20_000

# Term selection thresholds: minimum distinct contexts in toxic texts, and minimum lift over clean texts.
MIN_CONTEXTS, MIN_LIFT = 3, 20.0

# Candidate stem lengths, and the minimum number of distinct words in toxic texts that must start with a stem.
STEM_LENGTHS, MIN_FORMS = range(3, 10), 4

# Coefficients used when there are no labels, and the prior that small samples shrink towards. See _build_features.
DEFAULT_COEFFICIENTS = (-4.0, 3.0, 4.0)
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts using lower-case ``terms`` with weights up to 1. Accepts a custom lexicon: ``ToxicityModel({"idiot": 1.0})``."""

    terms: Mapping[str, float]
    ordinary: frozenset[str] = field(default_factory=frozenset)
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS
    max_edits: int = 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability, from 0 to 1, that the row's full ``text`` is toxic.

        Null text is treated as empty and gets the low score of any text without hits. The score depends only
        on the text, so identical texts score the same. An existing ``score`` column is overwritten.
        """
        scanner = self.scanner(docs.sparkSession)
        coefficients = np.array(self.curve)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (
                        _build_features(*scanner.get().evidence(texts)) * coefficients
                    ).sum(axis=1)
                )
            )

        return docs.withColumn("score", apply_text_udf(score_batch, "DOUBLE"))

    def scanner(self, spark: SparkSession) -> WorkerSingleton[TermScanner]:
        return WorkerSingleton(
            spark, TermScanner, dict(self.terms), self.ordinary, self.max_edits
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_edits: int = 1,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` labelled documents, where a ``label`` of 1 means toxic.

    ``known_terms`` are added to the learned terms with weight 1. Without labels, they are the entire lexicon.
    """
    spark = docs.sparkSession
    sample = materialize(sample_labelled_docs(docs, labels, max_rows), "sample")
    model = ToxicityModel(
        _learn_terms(sample) | {term.lower(): 1.0 for term in known_terms},
        max_edits=max_edits,
    )

    fuzzy_matches = sample.mapInArrow(
        partial(_find_fuzzy_matches, scanner=model.scanner(spark)),
        "word STRING, label INT",
    )
    allowlist = (
        fuzzy_matches.groupBy("word")
        .agg(avg("label").alias("toxic"))
        .filter("toxic < 0.5")
    )
    model = replace(model, ordinary=frozenset(row.word for row in allowlist.collect()))

    scanner = model.scanner(spark)
    evidence = apply_text_udf(
        lambda texts: pa.StructArray.from_arrays(
            scanner.get().evidence(texts), ["weight", "n_words"]
        ),
        "weight DOUBLE, n_words BIGINT",
    )
    rows = (
        sample.select("label", evidence.alias("evidence"))
        .select("evidence.*", "label")
        .collect()
    )
    release(sample)
    weights, n_words, is_toxic = np.array(sorted(rows), float).reshape(-1, 3).T
    return replace(
        model,
        curve=_fit_logistic_regression(_build_features(weights, n_words), is_toxic),
    )


def _learn_terms(sample: DataFrame) -> dict[str, float]:
    """Return the words and stems that indicate toxicity, weighted by a conservative estimate of their precision.

    Toxic occurrences are counted by distinct context (neighbouring words), so a duplicated passage counts once.
    A stem aggregates the counts of several word forms that may be too rare to learn individually.
    """
    occurrences = sample.mapInArrow(
        _extract_word_contexts, "word STRING, context BIGINT, clean BIGINT"
    )
    word_counts = occurrences.groupBy("word").agg(
        count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in ("toxic", "clean")}
    word_counts, totals = materialize_with_metrics(word_counts, "words", **sum_exprs)

    toxic, clean = col("toxic"), col("clean")
    stem_candidates = word_counts.withColumn(
        "cut", explode(lit(list(STEM_LENGTHS)))
    ).filter(col("cut") < length("word"))
    stems = stem_candidates.groupBy(
        concat(left("word", "cut"), lit(SUFFIX_WILDCARD)).alias("word")
    )
    stems = stems.agg(*sum_exprs.values(), count_if(toxic > 0).alias("forms")).filter(
        col("forms") >= MIN_FORMS
    )

    lift = toxic / (totals["toxic"] or 1) * (totals["clean"] or 0) / (clean + 1)
    terms = word_counts.unionByName(stems.drop("forms")).filter(
        (toxic >= MIN_CONTEXTS) & (lift >= MIN_LIFT)
    )
    term_rows = terms.collect()
    release(word_counts)
    # Drop stems with no more toxic occurrences than a longer stem: they would broaden the match without evidence.
    redundant_stems = {
        (term.word[:-2] + SUFFIX_WILDCARD, term.toxic)
        for term in term_rows
        if term.word.endswith(SUFFIX_WILDCARD)
    }
    return {
        word: (toxic - 2) / (toxic + 2 * clean)
        for word, toxic, clean in term_rows
        if (word, toxic) not in redundant_stems
    }


def _extract_word_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's context hashes in toxic texts and its document frequency in clean texts."""
    pattern = regex.compile(WORD_PATTERN)
    for batch in batches:
        for chunk in chunk_ranges(batch["text"], 2**23):
            clean_counts, toxic_contexts = Counter(), set()
            for row in batch[chunk].to_pylist():
                words = pattern.findall(row["text"].decode(errors="replace").lower())
                if row["label"]:
                    trigrams = zip(["", *words], words, [*words[1:], ""], strict=False)
                    toxic_contexts.update(
                        (word, zlib.crc32(f"{before} {after}".encode()))
                        for before, word, after in trigrams
                    )
                else:
                    clean_counts.update(set(words))
            yield pa.record_batch(
                {
                    "word": pa.array(
                        [*clean_counts, *(word for word, _ in toxic_contexts)],
                        pa.string(),
                    ),
                    "context": pa.array(
                        [None] * len(clean_counts)
                        + [context for _, context in toxic_contexts],
                        pa.int64(),
                    ),
                    "clean": pa.array(
                        [*clean_counts.values()] + [0] * len(toxic_contexts), pa.int64()
                    ),
                }
            )


def _find_fuzzy_matches(
    batches: Iterable[pa.RecordBatch], scanner: WorkerSingleton[TermScanner]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_ranges(batch["text"]):
            hits = [
                hit for hit in scanner.get().scan(batch["text"][chunk])[1] if hit.edits
            ]
            labels = batch["label"][chunk].take(
                pa.array([hit.text for hit in hits], pa.int64())
            )
            yield pa.record_batch(
                {
                    "word": pa.array([hit.word for hit in hits], pa.string()),
                    "label": labels,
                }
            )


def _build_features(weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, hit weight (capped at 2, then halved), and log-scaled weight per 100 words."""
    density = 100 * weights / np.maximum(n_words, 100)
    return np.column_stack(
        [np.ones(len(weights)), np.minimum(weights / 2, 1), np.log1p(density)]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior centred on the default coefficients.

    Updates use an upper bound on the Hessian (Böhning and Lindsay, 1988), so they cannot overshoot.
    """
    prior_mean = coefficients = np.array(DEFAULT_COEFFICIENTS)
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(coefficients))
    )
    while True:
        step = inverse_hessian_bound @ (
            features.T @ (labels - _sigmoid(features @ coefficients))
            - _PRIOR_STRENGTH * (coefficients - prior_mean)
        )
        coefficients = coefficients + step
        if np.abs(step).max() < 1e-4:
            return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
