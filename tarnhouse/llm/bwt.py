"""Build Burrows-Wheeler transforms (BWTs) of small string shards and merge them by interleave refinement.

Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). The interleave is the order of all shards'
rows in the merged transform. Each pass sorts it by one more symbol using only the shards' last columns,
so rows that are still tied after h passes share a prefix of h symbols.

A symbol is up to eight bytes wide, which reduces the number of passes by that factor. Each string is read
at every byte alignment within that width, so there is still one suffix per byte.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tarnhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    expand_ranges,
)

# Two ranks and a position must fit into one sort key.
_RANK_BITS = 21
MAX_SHARD_ROWS = 2**_RANK_BITS

# Placeholder for the symbol preceding the start of a string. It sorts before every real symbol.
_SENTINEL = -1


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT with one row per sorted suffix: its preceding symbol (``last``), ``string`` index and ``start`` offset.

    Symbols are indices into the sorted ``alphabet``. The first rows correspond to the string terminators.
    """

    alphabet: np.ndarray
    last: np.ndarray
    string: np.ndarray
    start: np.ndarray

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping from each row with a preceding symbol to the row of the suffix starting there."""
        mapping = np.empty(len(self.last), np.int64)
        mapping[_stable_sort(self.last)[1]] = np.arange(len(self.last))
        return mapping


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge, with rows indexed consecutively across shards.

    ``rows`` lists, in merged order, the rows that share a prefix as long as the merge depth, and ``intervals``
    holds the id of each row's prefix. If all rows were included, ``common`` is the length in symbols of each
    row's longest common prefix (LCP) with any other suffix, capped at the depth.
    """

    common: np.ndarray
    rows: np.ndarray
    intervals: np.ndarray


def symbol_width(length: int) -> int:
    """Return the largest symbol width, up to 8 bytes, that evenly divides ``length``."""
    return max(width for width in range(1, 9) if length % width == 0)


def symbols_at_each_byte(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes at each offset, including the end, into a zero-padded, order-preserving integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1).astype(
        np.uint64
    ) >> np.uint64(64 - 8 * width)


def transform(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> BurrowsWheelerTransform:
    """Compute the BWT, sorting suffixes by prefix doubling. Each string must be at least ``width`` bytes long."""
    lengths = np.diff(offsets)
    positions = expand_ranges(offsets[:-1], lengths + 1)
    if len(positions) > MAX_SHARD_ROWS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_ROWS} suffixes.")
    bounds = lengths_to_offsets(lengths + 1)
    widths = np.full(len(lengths), width)
    starts = expand_ranges(bounds[:-1], widths)
    ends = expand_ranges(bounds[1:] - width, widths)
    alphabet, symbols = np.unique(
        symbols_at_each_byte(data, width)[positions], return_inverse=True
    )

    # Give each terminator a unique rank so that comparisons never run past the end of a string.
    ranks = symbols + len(ends)
    ranks[ends] = np.arange(len(ends))
    indices = np.arange(len(ranks))
    prefix_length = width
    while True:
        keys = ranks << _RANK_BITS
        keys[:-prefix_length] |= ranks[prefix_length:]
        keys, order = _stable_sort(keys, _RANK_BITS)
        is_run_start = run_start_mask(keys)
        if is_run_start.all():
            break
        ranks[order] = np.cumsum(is_run_start) - 1
        prefix_length *= 2

    prev_symbols = symbols[indices - width]
    prev_symbols[starts] = _SENTINEL
    string_ids = offsets_to_row_indices(bounds)[order]
    return BurrowsWheelerTransform(
        alphabet, prev_symbols[order], string_ids, order - bounds[string_ids]
    )


def merge(
    shards: Sequence[BurrowsWheelerTransform],
    depth: int,
    has_duplicate: np.ndarray,
    include_mask: np.ndarray,
) -> MergeResult:
    """Refine the interleave of the shards ``depth`` times.

    ``has_duplicate`` marks the rows of strings that represent multiple copies and so always count as tied. Each
    pass extends a suffix by its preceding symbol, so ``include_mask`` only needs to select rows preceded by at
    least ``depth`` symbols. A row in a singleton interval is fully sorted and is skipped in later passes.
    """
    last_column = _remap_to_common_alphabet(shards)
    offsets = lengths_to_offsets(np.array([len(shard.last) for shard in shards]))
    lf_mapping = np.concatenate(
        [
            offset + shard.last_to_first()
            for offset, shard in zip(offsets, shards, strict=False)
        ]
    )

    lcp = np.zeros(len(last_column), np.int32)
    rows = np.flatnonzero(include_mask)
    intervals = np.zeros(len(rows), np.int32)
    for prefix_length in range(1, depth + 1):
        symbols, order = _stable_sort(last_column[rows])
        n_sentinels = np.searchsorted(symbols, _SENTINEL, side="right")
        symbols = symbols[n_sentinels:]
        order = order[n_sentinels:]
        rows = lf_mapping[rows[order]]
        is_run_start = run_start_mask(symbols) | run_start_mask(intervals[order])
        tied = has_duplicate[rows] | ~is_run_start
        tied[:-1] |= ~is_run_start[1:]
        tied = np.flatnonzero(tied)
        rows = rows[tied]
        intervals = np.cumsum(is_run_start[tied], dtype=np.int32)
        lcp[rows] = prefix_length
    return MergeResult(lcp, rows, intervals)


def _remap_to_common_alphabet(shards: Sequence[BurrowsWheelerTransform]) -> np.ndarray:
    """Concatenate the shards' last columns, remapped to indices into the union of their alphabets."""
    _, indices = np.unique(
        np.concatenate([shard.alphabet for shard in shards]), return_inverse=True
    )
    mappings = np.split(
        indices, np.cumsum([len(shard.alphabet) for shard in shards])[:-1]
    )
    return np.concatenate(
        [
            np.append(mapping, _SENTINEL)[shard.last]
            for mapping, shard in zip(mappings, shards, strict=True)
        ]
    )


def _stable_sort(
    keys: np.ndarray, index_bits: int = 32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packing both in one word is much faster than ``argsort``."""
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)
