"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.runtime.literals import create_literal_dataframe

SYLLABLES = "ka lo mi ne su ra to vé dü pa gi ho".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and word position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes null and duplicate IDs, duplicate rows, and texts that are null, empty,
    whitespace-only, identical except for case, repetitive or very long.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "One"),
        (9005, "one"),
        (9006, generate_text(9006, 80)),
        (9006, generate_text(9006, 80)),
        (9007, generate_text(9007, 70)),
        (9007, generate_text(9008, 70)),
        (None, generate_text(9009, 60)),
        (None, generate_text(9010, 60)),
        (None, None),
        (-5, "日本語の文章。 İstanbul 🙂 <|endoftext|> é\x00 it's  \n\n x"),
        (9011, "a" * 3000),
        (9012, "tick tock " * 400),
        (2**62, generate_text(9013, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and constant string ``extra_columns``."""
    docs_df = create_literal_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in extra_columns})


def create_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_dataframe(spark, rows, "doc_id BIGINT, label INT")
