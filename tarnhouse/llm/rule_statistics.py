"""Per-document text statistics used by quality rules. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tarnhouse.llm.arrays import (
    hash_combine,
    flatten_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from tarnhouse.llm.texts import Words, apply_text_udf

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"'(),.:;?"
SHORT_WORD_CHARS = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are SYMBOLS",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once, the first included",
    "n_lines": "lines that hold a word",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_punctuation": "characters that are PUNCTUATION",
    "n_short_words": "words of at most SHORT_WORD_CHARS code points, as most function words are",
}


def rule_statistics(text: Column | str = "text") -> Column:
    """Return a struct column of :data:`STATISTICS` for each text. All fields are 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} BIGINT" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = flatten_binary(words.vocabulary)

    def count_chars(charset: bytes | range) -> np.ndarray:
        in_charset = np.isin(np.arange(256), list(charset))
        return words.total(row_sums(in_charset[vocab_bytes], vocab_offsets))

    word_lengths = row_sums(vocab_bytes & 0xC0 != 0x80, vocab_offsets)
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_chars(range(ord("A"), ord("Z") + 1)),
        "n_digits": count_chars(b"0123456789"),
        "n_punctuation": count_chars(PUNCTUATION),
        "n_short_words": words.total(word_lengths <= SHORT_WORD_CHARS),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_lists = pc.split_pattern(texts, b"\n")
    lines = line_lists.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_idx = offsets_to_row_indices(
        lengths_to_offsets(line_lists.value_lengths().to_numpy())
    )[has_word]
    keys = np.sort(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        keys[run_start_mask(keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, compared by a 64-bit hash of the text index and the three words."""
    codes = words.codes.astype(np.uint64)
    text_idx = offsets_to_row_indices(words.offsets).view(np.uint64)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    shift = np.uint64(32)
    keys = hash_combine(
        text_idx[:-2] << shift | codes[:-2], codes[1:-1] << shift | codes[2:]
    )[starts]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
    duplicate_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx - 1])]]
    is_covered = np.zeros(len(codes), bool)
    is_covered[duplicate_starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, words.offsets)
