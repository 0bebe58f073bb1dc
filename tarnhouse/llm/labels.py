"""Labelled data for model training: the holdout split and bounded-size sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tarnhouse.llm.texts import text_bytes

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout fold, which must not be used for training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0 or 1 ``label`` per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    return label_ranges.filter("least = greatest").select(
        "doc_id", col("least").cast("int").alias("label")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the distinct ``text`` (as bytes) and ``label`` of at most ``max_rows`` labelled documents.

    Documents are sampled by a hash of their id, so the result does not depend on partitioning or row order.
    Duplicate texts with the same label appear once.
    """
    matched_labels = binary_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
