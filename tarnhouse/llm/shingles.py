"""Represent texts as sets of word shingles, each encoded as a 64-bit hash."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tarnhouse.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
    mix64,
    expand_ranges,
)
from tarnhouse.llm.texts import Words, apply_text_udf

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Prefix filtering: ``head`` extends the prefix that any similar set must overlap by 1/_SPARE of the set size.
_SPARE = 16


def min_overlap[Size: (np.ndarray, int)](size: Size, percent: int) -> Size:
    """Return the minimum number of shingles a set of this size must share with another to be ``percent`` similar."""
    return (percent * size + 99) // 100


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles (with A-Z lowercased) and the per-text offsets into them.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = flatten_binary(words.vocabulary)
    lowercase_vocab = binary_array(
        vocab_bytes.tobytes().lower(), vocab_offsets
    ).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], words.counts)] = word_hashes[words.codes]
    hashes = padded[: len(padded) - width + 1].copy()
    for word_offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[word_offset : word_offset + len(hashes)]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = mix64(hashes[expand_ranges(padded_offsets[:-1], counts)]).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def shingle_set_profile(width: int, percent: int) -> Column:
    """Return a struct column with the ``size``, ``digest`` and prefix (``head``) of the shingle set of ``text``.

    The prefix holds the smallest shingle hashes. If another set is ``percent`` similar, their smallest shared
    shingles appear in both prefixes, so at most ``max_private`` shingles are unique to this prefix.
    """
    schema = "size INT, digest BINARY, head ARRAY<BIGINT>, max_private INT"
    return apply_text_udf(
        partial(_compute_profiles, width=width, percent=percent), schema
    )


def _compute_profiles(texts: pa.Array, width: int, percent: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    min_overlaps = min_overlap(sizes, percent)
    prefix_sizes = np.minimum(sizes, sizes - min_overlaps - (-sizes // _SPARE))
    fields = {
        "size": sizes.astype(np.int32),
        "digest": pa.array(
            [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
        ),
        "head": list_array(
            shingles[expand_ranges(offsets[:-1], prefix_sizes)],
            lengths_to_offsets(prefix_sizes),
        ),
        "max_private": (prefix_sizes + (-min_overlaps // _SPARE)).astype(np.int32),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
