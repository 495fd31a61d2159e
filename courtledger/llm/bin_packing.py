"""Bin packing on a histogram of lengths. The cost depends on bin capacity rather than the number of items."""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` identical bins, whose ``contents`` are ``(length, copies)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest with best-fit decreasing."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Apply the Martello-Toth reduction, returning dominant patterns of up to three items and the remaining counts.

    One bin completion dominates another if the other can be partitioned into subsets that each fit in place of one
    of its items. A completion that dominates all others can be fixed without losing optimality. It stays dominant
    as items are removed, so all its copies are fixed at once.
    """
    counts, capacity, fixed_patterns = counts.copy(), len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length]:
            counts[length] -= 1
            completion = _find_dominant_completion(counts[: capacity - length + 1])
            counts[length] += 1
            if completion is None:
                break
            items = [length, *completion]
            contents = tuple(
                (item, items.count(item)) for item in sorted(set(items), reverse=True)
            )
            num_bins = min(int(counts[item]) // copies for item, copies in contents)
            np.subtract.at(counts, items, num_bins)
            fixed_patterns.append(BinPattern(contents, num_bins))
    return fixed_patterns, counts


def _find_dominant_completion(counts: np.ndarray) -> list[int] | None:
    """Return a provably dominant completion of at most two items for free space ``len(counts) - 1``, or None."""
    residual = len(counts) - 1
    lengths = np.flatnonzero(counts)
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == residual or len(items) == 1 or items[:2].sum() > residual:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= residual:
        return None

    # Two items fit but three do not. Pair each item with the largest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, residual - items, "right"), np.arange(len(items))
        )
        - 1
    )
    has_pair = pair_indices >= 0
    if (items[has_pair] + items[pair_indices[has_pair]]).max() <= largest:
        return [largest]
    if has_pair[-1] and items[pair_indices[-1]] == items[pair_indices.max()]:
        return [largest, int(items[pair_indices[-1]])]
    return None


def best_fit(counts: np.ndarray) -> list[BinPattern]:
    """Pack items using best-fit decreasing. Each distinct length adds at most two patterns."""
    capacity = len(counts) - 1
    residuals = []
    patterns_by_residual = {}

    def add_pattern(residual: int, pattern: BinPattern) -> None:
        if pattern.bins:
            insort(residuals, residual)
            patterns_by_residual.setdefault(residual, []).append(pattern)

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(residuals, length)
            fits_open_bin = best_index < len(residuals)
            residual = residuals.pop(best_index) if fits_open_bin else capacity
            contents, available_bins = (
                patterns_by_residual[residual].pop()
                if fits_open_bin
                else ((), remaining)
            )
            copies = min(residual // length, remaining)
            num_bins = min(available_bins, remaining // copies)
            add_pattern(
                residual - length * copies,
                BinPattern((*contents, (length, copies)), num_bins),
            )
            if fits_open_bin:
                add_pattern(residual, BinPattern(contents, available_bins - num_bins))
            remaining -= num_bins * copies
    return [
        pattern for patterns in patterns_by_residual.values() for pattern in patterns
    ]
