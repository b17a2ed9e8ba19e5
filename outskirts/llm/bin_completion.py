"""Bin packing by bin completion (Korf, 2002). Each task runs this search locally on its own item lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np


def complete_bins(
    lengths: Sequence[int], capacity: int, max_retries: int
) -> list[list[int]]:
    """Return the lengths in each bin of the best packing found. Never uses more bins than best-fit decreasing.

    Each search node fills the bin holding the largest remaining item and branches on its undominated completions.
    A branch is pruned once it wastes too much capacity to improve on the best packing so far. The search stops
    at a proven optimum, or after ``max_retries`` completions in total, not counting the first for each bin.
    """
    best_bins = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    remaining = sorted(lengths)
    total_length = sum(lengths)
    stack: list[tuple[list[int], int]] = []
    waste = start_branch = 0
    while len(best_bins) > min_bins and max_retries >= 0:
        if not remaining and len(stack) < len(best_bins):
            best_bins = [bin_items for bin_items, _ in stack]
            continue
        waste_budget = (len(best_bins) - 1) * capacity - total_length - waste
        bin_items = None
        if remaining and waste_budget >= 0:
            free_space = capacity - remaining[-1]
            candidates = remaining[
                : min(bisect_right(remaining, free_space), len(remaining) - 1)
            ]
            branches = enumerate(_bin_completions(candidates, free_space, waste_budget))
            for branch, completion in islice(
                branches, start_branch, start_branch + max_retries + 1
            ):
                max_retries -= branch > 0
                # The first completion is never dominated: a fuller one, or one with larger items, would precede it.
                if branch == 0 or not _is_dominated(
                    completion, candidates, free_space - sum(completion)
                ):
                    bin_items = [remaining[-1], *completion]
                    break
        if bin_items:
            for length in bin_items:
                del remaining[bisect_right(remaining, length) - 1]
            stack.append((bin_items, branch))
            waste = waste + capacity - sum(bin_items)
            start_branch = 0
        elif stack:
            bin_items, branch = stack.pop()
            for length in bin_items:
                insort(remaining, length)
            waste = waste - capacity + sum(bin_items)
            start_branch = branch + 1
        else:
            break
    return best_bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(bins_by_free_space, (length, 0))
        if best_fit_idx < len(bins_by_free_space):
            free_space, bin_idx = bins_by_free_space.pop(best_fit_idx)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(length)
        insort(bins_by_free_space, (free_space - length, bin_idx))
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Free space in a bin holding a large item counts as waste unless there are enough small items to fill it.
    """
    sorted_lengths = np.sort(np.asarray(lengths, np.int64))
    free_space = capacity - sorted_lengths[2 * sorted_lengths > capacity][::-1]
    max_fill = np.concatenate([[0], np.cumsum(sorted_lengths)])[
        np.searchsorted(sorted_lengths, free_space, "right")
    ]
    waste = np.max(np.cumsum(free_space) - max_fill, initial=0)
    return -(-int(sorted_lengths.sum() + waste) // capacity)


def _bin_completions(
    lengths: list[int], free_space: int, waste_budget: int
) -> Iterator[list[int]]:
    """Yield subsets of ``lengths`` that fit in ``free_space`` and leave at most ``waste_budget`` unused.

    ``lengths`` must be sorted ascending. The fullest subsets come first, with ties broken by largest items.
    """
    if lengths and lengths[-1] == free_space:
        yield [free_space]
        return
    # Bit s of reachable[k] is set if a subset of the k smallest lengths sums to s.
    mask = (2 << free_space) - 1
    reachable = list(
        accumulate(
            lengths, lambda sums, length: sums | (sums << length) & mask, initial=1
        )
    )
    for target_sum in range(free_space, max(free_space - waste_budget, 0) - 1, -1):
        if reachable[-1] >> target_sum & 1:
            yield from _subsets_with_sum(lengths, reachable, target_sum)


def _subsets_with_sum(
    lengths: list[int], reachable: list[int], remaining_sum: int
) -> Iterator[list[int]]:
    subset: list[int] = []
    n_candidates = bisect_right(lengths, remaining_sum)
    while True:
        if not remaining_sum:
            yield list(subset)
        if remaining_sum and reachable[n_candidates] >> remaining_sum & 1:
            length = lengths[n_candidates - 1]
            if reachable[n_candidates - 1] >> (remaining_sum - length) & 1:
                subset.append(length)
                remaining_sum -= length
                n_candidates = min(
                    n_candidates - 1, bisect_right(lengths, remaining_sum)
                )
                continue
        elif subset:
            length = subset.pop()
            remaining_sum += length
        else:
            return
        n_candidates = bisect_left(lengths, length)


def _is_dominated(completion: list[int], lengths: list[int], slack: int) -> bool:
    """Check whether an unused item could be added to the completion, or replace several items or a smaller one."""
    subset_sums, replaceable = 0, 1
    for length in completion:
        replaceable |= subset_sums << length | 2 << length
        subset_sums |= subset_sums << length | 1 << length
    slack_mask = (2 << slack) - 1
    return any(
        replaceable << slack >> unused & slack_mask
        for unused in Counter(lengths) - Counter(completion)
    )
