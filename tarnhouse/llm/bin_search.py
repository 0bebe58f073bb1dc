"""Bin packing for a bounded group of items: best-fit decreasing followed by local search.

The search increases the sum of squared bin loads. That sum grows whenever load moves from a lighter bin to
a heavier one, so swaps fill some bins to capacity and empty others, which can then be dropped.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Place each item, longest first, in the tightest bin that fits it and return the item indices per bin."""
    bins: Bins = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if fit_mask := free_space_mask >> lengths[item]:
            free_space = lengths[item] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - lengths[item]].append(target_bin)
        free_space_mask |= 1 << (free_space - lengths[item])
    return bins


def improve_by_swaps(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Apply moves, one-for-one swaps and two-for-one swaps between underfull bins, dropping emptied bins.

    Stops when no swap increases the sum of squared loads or the bin count reaches the lower bound.
    """
    bins = [list(items) for items in bins]
    min_bins = lower_bound(lengths, capacity)
    while len(bins) > min_bins:
        underfull = [
            items for items in bins if sum(lengths[item] for item in items) < capacity
        ]
        if not _run_swap_pass(underfull, lengths, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins.

    Items of length at least k cannot share a bin with items longer than capacity - k.
    """
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 2)
    suffix_counts = np.cumsum(counts[::-1])[::-1]
    suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    k = np.arange(capacity // 2 + 1)
    large_threshold = capacity - k + 1
    volume_bounds = (
        suffix_counts[large_threshold]
        - (suffix_volumes[large_threshold] - suffix_volumes[k]) // capacity
    )
    return int(max(volume_bounds.max(), suffix_counts[capacity // 2 + 1]))


def _subsets_by_length(
    items: list[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with at most two of a bin's items to the smallest such subset."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(candidates, 2)}
    return pairs | {lengths[item]: (item,) for item in candidates} | {0: ()}


def _run_swap_pass(bins: Bins, lengths: Sequence[int], capacity: int) -> bool:
    """Apply each bin's best swaps in place, lightest bin first, and return whether any were made.

    Receiver subsets are computed once per pass, so a modified bin cannot be a receiver until the next pass.
    """
    loads = np.array([sum(lengths[item] for item in items) for items in bins])
    bin_subsets = [_subsets_by_length(items, lengths) for items in bins]
    counts = [len(subsets) for subsets in bin_subsets]
    offsets = np.cumsum([0, *counts])
    subset_to_bin = np.repeat(np.arange(len(bins)), counts)
    subset_lengths = np.array([length for subsets in bin_subsets for length in subsets])
    is_pair = np.array(
        [len(subset) == 2 for subsets in bin_subsets for subset in subsets.values()]
    )
    receiver_loads = loads[subset_to_bin]
    # Index into the best-fit lookup table, giving the longest donor subset that fits. Index 0 means no swap.
    lookup_indices = (
        subset_lengths + capacity - receiver_loads + is_pair * (capacity + 1)
    )

    changed = False
    for donor in np.argsort(loads, kind="stable").tolist():
        donor_slice = slice(offsets[donor], offsets[donor + 1])
        while bins[donor]:
            donor_subsets = _subsets_by_length(bins[donor], lengths)
            deltas = np.maximum(
                _best_fit_lookup(donor_subsets, capacity)[lookup_indices]
                - subset_lengths,
                0,
            )
            gains = deltas * (receiver_loads + deltas - loads[donor])
            gains[donor_slice] = 0
            best = int(gains.argmax())
            if gains[best] <= 0:
                break
            receiver = subset_to_bin[best]
            outgoing, incoming = (
                donor_subsets[subset_lengths[best] + deltas[best]],
                bin_subsets[receiver][subset_lengths[best]],
            )
            bins[donor][:] = [
                *(item for item in bins[donor] if item not in outgoing),
                *incoming,
            ]
            bins[receiver][:] = [
                *(item for item in bins[receiver] if item not in incoming),
                *outgoing,
            ]
            loads[donor] -= deltas[best]
            loads[receiver] += deltas[best]
            lookup_indices[donor_slice] = lookup_indices[
                offsets[receiver] : offsets[receiver + 1]
            ] = 0
            changed = True
    return changed


def _best_fit_lookup(subsets: dict[int, tuple[int, ...]], capacity: int) -> np.ndarray:
    """Build a lookup table from free space (0 to ``capacity``) to the largest subset length that fits.

    The first half considers all subsets; the second half considers single items only.
    """
    table = np.zeros((2, capacity + 1), np.int64)
    for length, subset in subsets.items():
        table[: 1 if len(subset) == 2 else 2, length] = length
    return np.maximum.accumulate(table, axis=1).ravel()
