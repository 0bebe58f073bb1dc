"""Person name normalization across differences in case, whitespace, accents and word order."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    element_at,
    left,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold(text: pd.Series) -> pd.Series:
    """Case-fold text and strip accents. This is a UDF because Spark has no built-in Unicode normalization.

    Only diacritics of alphabetic scripts are removed. Kana voicing marks are kept, as they distinguish characters.
    """
    return (
        text.str.normalize("NFKD")
        .str.casefold()
        .str.replace(r"[\u0300-\u036f]", "", regex=True)
    )


def tokenize_name(normalized_name: Column) -> Column:
    """Split a normalized name into words with the family name last: ``doe, j.`` becomes ``j`` and ``doe``."""
    given_name_first = regexp_replace(normalized_name, r"(?s)^([^,]*),(.*)\z", "$2 $1")
    return regexp_extract_all(
        given_name_first, lit(r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*"), 0
    )


def abbreviate_name(words: Column) -> Column:
    """Return the first initial and family name, such as ``j doe``, or null for a single-word name."""
    return when(
        array_size(words) > 1,
        concat_ws(" ", left(words[0], lit(1)), element_at(words, -1)),
    )
