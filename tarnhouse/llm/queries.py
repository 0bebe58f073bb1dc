"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables named ``<name>.parquet``.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` holds ``quality`` and ``toxic`` for a subset of them.
``pages`` has ``page_id`` and ``url``, and ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_extract, sha2, size

from tarnhouse.llm.host_reputation import UrlRule, classify_urls, url_path
from tarnhouse.llm.labels import binary_labels, is_held_out
from tarnhouse.llm.mixing import mix_sources
from tarnhouse.llm.near_duplicates import near_duplicate_groups
from tarnhouse.llm.neighbours import build_index, nearest_neighbours
from tarnhouse.llm.packing import tokenize_and_split, pack_pieces
from tarnhouse.llm.quality_classifier import QualityModel, fit_quality
from tarnhouse.llm.quality_rules import apply_quality_rules
from tarnhouse.llm.repeats import find_duplicate_spans
from tarnhouse.llm.texts import text_bytes
from tarnhouse.llm.token_files import TokenFiles
from tarnhouse.llm.tokenizing import tokenizer_file
from tarnhouse.llm.toxicity import fit_toxicity
from tarnhouse.runtime.scratch import new_scratch_path
from tarnhouse.sources.raw_tables import raw_table_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Independent DuckDB reference query for the pages that match a URL rule.
URL_RULE_MATCHES_SQL = """
    WITH located AS (
        SELECT page_id,
            translate(regexp_extract(url, '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules(verdict, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
            ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    )
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM located JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TOXIC_FROM, GOOD_FROM = 0.5, 0.3
QUERY_SAMPLE_INTERVAL = 20
FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return fit_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "quality"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the fixed URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as good if
    its document is labelled high-quality and non-toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_good = (col("quality") == 1) & (col("toxic") == 0)
    labels = binary_labels(
        read_table(spark, data_dir, "labels").select(
            "doc_id", is_good.cast("int").alias("label")
        )
    )
    doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]+)(?:\.html?|/)?$", 1
    ).try_cast("long")
    outcomes = (
        pages.withColumn("doc_id", doc_id)
        .join(labels, "doc_id")
        .withColumn("good", col("label") == 1)
    )
    classified_df = classify_urls(pages, outcomes, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "reputation", "upper_bound"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours by inner product for every 20th ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k=20,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity(docs, training_labels(spark, data_dir, "toxic")).score(docs),
        TOXIC_FROM,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the corpus, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    files = TokenFiles(spark, folder or new_scratch_path(spark, "tokens"))
    files.write(
        read_table(spark, data_dir, "documents"), tokenizer_file(FILE_TOKENIZER)
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and return each document's removal counts and remaining-text hash."""
    n_bytes = length(text_bytes()).cast("long")
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using the base rules and its anomaly score."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "quality"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's sequence id, offset and checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    return _select_predictions(
        quality_model(spark, data_dir).score(read_table(spark, data_dir, "documents")),
        GOOD_FROM,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using a 0.8 five-word shingle similarity threshold."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
