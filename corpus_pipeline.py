"""Pipeline that turns raw documents into packed training sequences, using five :mod:`tarnhouse.llm` stages.

Each stage takes the SparkSession, the previous stage's output and the table directory. Every stage except the
last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from tarnhouse.llm.mixing import mix_sources
from tarnhouse.llm.near_duplicates import drop_near_duplicates
from tarnhouse.llm.packing import tokenize_and_split, pack_pieces
from tarnhouse.llm.queries import (
    GOOD_FROM,
    PACKING_TOKENIZER,
    quality_model,
    read_table,
)
from tarnhouse.llm.repeats import remove_duplicate_spans
from tarnhouse.llm.tokenizing import tokenizer_file
from tarnhouse.runtime.scratch import materialize, release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    return (
        quality_model(spark, sf_dir)
        .score(docs)
        .filter(col("score") >= GOOD_FROM)
        .select(*COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate text spans and drop documents that end up empty."""
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return remove_duplicate_spans(docs).withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with temperature-scaled source weights. Upsampled documents keep their id."""
    return mix_sources(docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the resulting pieces, with their ``ids``, into 2048-token sequences."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER))
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
