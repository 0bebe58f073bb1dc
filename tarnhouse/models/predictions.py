"""Predict a work's open access status and citations from categorical features such as ``country=DE`` or ``team=2``.

The models train on works published before a cutoff date and score the rest. Feature hashing maps every feature,
however rare, to a coefficient, and L2 regularization shrinks the coefficients that have little support.
"""

from datetime import date
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    avg,
    col,
    concat,
    datediff,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from tarnhouse.functions import work_fields
from tarnhouse.functions.arrays import constant_array
from tarnhouse.operators.relational import filter_not_null
from tarnhouse.operators.work_versions import valid_fetches, last_fetches
from tarnhouse.runtime.scratch import materialize_with_metrics

# Size of the hashed feature vector. Raise it to limit collisions if there are hundreds of thousands of distinct features.
HASH_BUCKETS = 2**17

# L2 regularization strength, in works: a feature seen about this many times has its coefficient halved.
PRIOR_WORKS = 20

# Distributed sums run in nondeterministic order. Scores are rounded well above that floating-point noise.
_DECIMALS = 4


def predict_open_access(
    raw: DataFrame, cutoff: date, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Predict the open access ``probability`` of each work outside the training set, using logistic regression."""
    works = _latest_works_with_feature_fields(raw).select(
        "work_id", "publication_date", "is_open_access", _feature_tokens()
    )
    works, label_stats = _label_training_works(
        works, col("is_open_access").cast("double"), cutoff
    )
    if label_stats["spread"]:
        # Scale the penalty by 1/4, the maximum variance of a binary label.
        estimator = LogisticRegression(
            regParam=PRIOR_WORKS / 4 / label_stats["works"], standardization=False
        )
        scored = _fit_and_score(estimator, works, buckets).withColumn(
            "prediction", 1 / (1 + exp(-col("prediction")))
        )
    else:
        scored = works.withColumn(
            "prediction", lit(label_stats["mean"] if label_stats["works"] else 0.5)
        )
    probability = F.round("prediction", _DECIMALS).alias("probability")
    return scored.filter(col("label").isNull()).select(
        "work_id", "is_open_access", probability
    )


def predict_citations(
    raw: DataFrame, cutoff: date, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the ``predicted`` citation count of each work published on or after the cutoff.

    Fits a ridge regression on ln(1 + citations), with open access status and age at fetch time as
    additional features. Negative counts are treated as missing.
    """
    citations = col("cited_by_count")
    feature_tokens = _feature_tokens(
        age=array(_log2_bucket(datediff("ingest_ts", "publication_date"))),
        open=array("is_open_access"),
    )
    works = _latest_works_with_feature_fields(raw).select(
        "work_id",
        "publication_date",
        when(citations >= 0, citations).alias("cited_by_count"),
        feature_tokens,
    )
    works, label_stats = _label_training_works(works, log1p(citations), cutoff)
    if label_stats["spread"]:
        estimator = LinearRegression(
            solver="l-bfgs",
            regParam=PRIOR_WORKS / label_stats["works"],
            standardization=False,
        )
        scored = _fit_and_score(estimator, works, buckets)
    else:
        scored = works.withColumn("prediction", lit(label_stats["mean"] or 0.0))
    clipped_count = least(expm1(greatest("prediction", lit(0.0))), lit(2.0**31))
    predicted = F.round(clipped_count, _DECIMALS).alias("predicted")
    return scored.filter(col("publication_date") >= cutoff).select(
        "work_id", "cited_by_count", predicted
    )


def _latest_works_with_feature_fields(raw: DataFrame) -> DataFrame:
    """Return the feature source fields from each work's latest fetch, so features are computed only once per work."""
    return last_fetches(
        valid_fetches(
            raw,
            "publication_date",
            "cited_by_count",
            "authorships",
            "concepts",
            work_fields.is_open_access(),
        )
    )


def _feature_tokens(**extra_features: Column) -> Column:
    """Encode a work's subjects, affiliations, team size and ``extra_features`` arrays as ``name=value`` tokens."""
    features = {
        "field": array(work_fields.main_concept()),
        "concept": work_fields.concepts(),
        "country": work_fields.countries(),
        "institution": work_fields.institutions(),
        "team": array(_log2_bucket(array_size(work_fields.authors()))),
        **extra_features,
    }

    def to_tokens(name: str) -> Column:
        return transform(
            features[name], lambda value: concat(lit(f"{name}="), value.cast("string"))
        )

    return array_compact(concat(*map(to_tokens, features))).alias("traits")


def _log2_bucket(value: Column) -> Column:
    """Return a bucket index that increases by one each time the value doubles."""
    return floor(log2(greatest(value, lit(1))))


def _label_training_works(
    works: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, dict[str, Any]]:
    """Set ``label`` only for works published before the cutoff. Also return the label count, mean and range."""
    return materialize_with_metrics(
        works.withColumn("label", when(col("publication_date") < cutoff, label)),
        "examples",
        works=F.count("label"),
        mean=avg("label"),
        spread=F.max("label") - F.min("label"),
    )


def _fit_and_score(estimator: Estimator, works: DataFrame, buckets: int) -> DataFrame:
    """Fit on the ``traits`` of the works with a ``label``, then add the linear ``prediction`` for every work.

    Only the coefficients are sent to executors. Serializing the fitted model would include its training summary.
    """
    encoded = HashingTF(
        numFeatures=buckets, inputCol="traits", outputCol="features"
    ).transform(works)
    # Run the solver to convergence rather than for a fixed number of iterations.
    model = estimator.setMaxIter(2**31 - 1).fit(filter_not_null(encoded, "label"))
    weights = constant_array(model.coefficients.toArray())
    features = unwrap_udt(col("features"))
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda bucket, count: weights[bucket] * count,
    )
    prediction = aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
    return encoded.withColumn("prediction", prediction)
