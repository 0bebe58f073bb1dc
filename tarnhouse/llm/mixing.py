"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target size in the mix divided by its actual size. The number of copies of each
document is Poisson distributed with that mean, and is sampled by evaluating the inverse CDF at a hash of the
document. Sampling is deterministic, so a retried task produces the same rows, and no source has to be
collected into a single partition.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tarnhouse.operators.skew import join_skewed
from tarnhouse.runtime.scratch import materialize_with_metrics

# Counts more than this many standard deviations from the mean are too rare for a 53-bit uniform sample to resolve.
_POISSON_TAIL_SIGMAS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the mix, in expectation.

    See :func:`compute_sampling_rates` for the targets. Each output row is a document with its source's
    ``target_share`` and ``rate``, a zero-based ``copy`` index and the ``shuffle_key`` used to sort the rows.

    A null source is treated as its own source, and null text has size 0. Sampling hashes both id and text, so rows
    with null ids are sampled independently and duplicate rows get the same number of copies. Existing columns with
    these names are overwritten.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs, size).select(
        "source", "target_share", "rate"
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.drop("target_share", "rate", "copy", "shuffle_key")
    rows = join_skewed(
        rows.select("source", doc_hash.alias("draw"), struct("*").alias("document")),
        rates,
        ["source"],
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    with_copy_counts = rows.withColumn("copies", poisson_quantile(uniform, col("rate")))
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    replicated = with_copy_counts.withColumn("copy", explode(copy_indices))
    shuffle_key = xxhash64("draw", "copy").alias("shuffle_key")
    return replicated.select(
        "document.*", "target_share", "rate", "copy", shuffle_key
    ).orderBy("shuffle_key")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mix and the sampling ``rate`` to achieve it.

    Shares are proportional to ``weights``, and 0 for unlisted sources. Without weights they are proportional to
    size ** (1 / temperature), which upsamples small sources. The mix is ``epochs`` times the size of the corpus.
    ``size`` is the per-document size, by default the text length in bytes. A source of size 0 gets a share of 0.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive."
        )
    size = octet_length("text") if size is None else size
    source_sizes = docs.groupBy("source").agg(
        F.sum(greatest(size, lit(0))).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        map_entries = chain.from_iterable(
            (lit(source), lit(float(weight))) for source, weight in weights.items()
        )
        weight = try_element_at(
            create_map(*map_entries).cast("map<string, double>"), col("source")
        )
    weighted = source_sizes.withColumn(
        "weight", coalesce(when(col("size") > 0, weight), lit(0.0))
    )
    weighted, totals = materialize_with_metrics(
        weighted, "sources", size=F.sum("size"), weight=F.sum("weight")
    )
    share = col("weight") / (totals["weight"] or 1.0)
    rate = coalesce(
        try_divide(share * epochs * (totals["size"] or 0), col("size")), lit(0.0)
    )
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with the given ``mean`` reaches ``probability``.

    To avoid underflow for large means, the PMF terms are computed by recurrence from the lowest count with
    non-negligible probability, and normalized by their sum.
    """
    min_count = greatest(lit(0), floor(mean - _POISSON_TAIL_SIGMAS * sqrt(mean)))
    counts = sequence(
        min_count, ceil(mean + _POISSON_TAIL_SIGMAS * sqrt(mean)) + _POISSON_TAIL_SIGMAS
    )

    def accumulate_mass(target: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            mass = acc["mass"] + acc["term"]
            return struct(
                (acc["term"] * mean / (count + 1)).alias("term"),
                mass.alias("mass"),
                (acc["below"] + (mass < acc["target"]).cast("int")).alias("below"),
                acc["target"].alias("target"),
            )

        initial = struct(
            lit(1.0).alias("term"),
            lit(0.0).alias("mass"),
            lit(0).alias("below"),
            target.alias("target"),
        )
        return aggregate(counts, initial, add_term)

    return (
        min_count
        + accumulate_mass(probability * accumulate_mass(lit(0.0))["mass"])["below"]
    ).cast("int")
