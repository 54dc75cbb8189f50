"""Plan which piece lengths to pack into the same sequence, using only a length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Patterns of up to three
lengths that fill a sequence exactly are enumerated, their repeat counts are fitted to the histogram and
rounded, and the remaining pieces are packed with best-fit decreasing. The cost depends on the sequence
length, not the number of documents.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from skyledger.llm.arrays import concat_ranges

STEPS_PER_FIT = 40
PATTERNS_PER_LENGTH = 4

PackingPlan = list[tuple[tuple[int, ...], int]]


def plan_packs(histogram: np.ndarray) -> PackingPlan:
    """Return ``(lengths, repeat count)`` pairs that use exactly ``histogram[length]`` pieces of each length.

    The sequence capacity is the histogram's last index.
    """
    patterns, repeats = fit_pattern_counts(
        enumerate_full_patterns(histogram), histogram
    )
    packs, remaining = _round_pattern_counts(patterns, repeats, histogram)
    return packs + pack_best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity; 0 marks an unused slot."""
    capacity = len(histogram) - 1
    lengths = np.union1d(np.flatnonzero(histogram), [0])
    free_space = capacity - lengths
    starts = np.searchsorted(lengths, (free_space + 1) // 2)
    counts = np.maximum(
        np.searchsorted(lengths, np.minimum(lengths, free_space), "right") - starts, 0
    )
    longest = np.repeat(lengths, counts)
    middle = lengths[concat_ranges(starts, counts)]
    patterns = np.stack([longest, middle, capacity - longest - middle])
    return np.ascontiguousarray(patterns[:, np.isin(patterns[2], lengths)])


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a small subset of patterns with non-negative repeat counts fitted to the histogram by least squares.

    Multiplicative updates keep the counts non-negative. The error is relative and weighted toward long
    pieces, which are the hardest to pack afterward. Many solutions fit equally well, and one spread over too
    many patterns would round to zero, so the less-used half of the patterns is pruned between fits.
    """
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    repeats = np.where(
        patterns > 0, histogram[patterns] / max(histogram.sum(), 1), 1
    ).prod(axis=0)
    while True:
        target = (weights * histogram)[patterns].sum(axis=0)
        for _ in range(STEPS_PER_FIT):
            repeats *= target / (
                weights * _count_length_usage(patterns, repeats, len(histogram))
            )[patterns].sum(axis=0)
        if len(repeats) <= PATTERNS_PER_LENGTH * np.count_nonzero(histogram):
            return patterns, repeats
        min_available = np.where(patterns > 0, histogram[patterns], np.inf).min(axis=0)
        top_indices = np.argsort(repeats / min_available, kind="stable")[
            len(repeats) // 2 :
        ]
        patterns = patterns[:, top_indices]
        repeats = repeats[top_indices]


def pack_best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack with best-fit decreasing, assigning pieces of one length in bulk to sequences with identical contents."""
    capacity = len(histogram) - 1
    packs_by_free_space: dict[int, PackingPlan] = defaultdict(list)
    sorted_free_spaces: list[int] = []

    def add_pack(free_space: int, lengths: tuple[int, ...], count: int) -> None:
        if count:
            if not packs_by_free_space[free_space]:
                insort(sorted_free_spaces, free_space)
            packs_by_free_space[free_space].append((lengths, count))

    add_pack(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit_idx = bisect_left(sorted_free_spaces, length)
            free_space = sorted_free_spaces[best_fit_idx]
            lengths, count = packs_by_free_space[free_space].pop()
            if not packs_by_free_space[free_space]:
                del sorted_free_spaces[best_fit_idx]
            pieces_per_sequence = min(free_space // length, remaining)
            n_sequences = min(count, remaining // pieces_per_sequence)
            add_pack(free_space, lengths, count - n_sequences)
            add_pack(
                free_space - pieces_per_sequence * length,
                lengths + (length,) * pieces_per_sequence,
                n_sequences,
            )
            remaining -= pieces_per_sequence * n_sequences
    return [pack for packs in packs_by_free_space.values() for pack in packs if pack[0]]


def _count_length_usage(
    patterns: np.ndarray, repeats: np.ndarray, n_bins: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, n_bins) for lengths in patterns)


def _round_pattern_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeat counts, largest first and capped by the available pieces; return the packs and residual histogram."""
    order = np.argsort(-repeats, kind="stable")
    remaining, packs = histogram.tolist(), []
    for pattern, fitted_count in zip(
        patterns.T[order].tolist(), repeats[order].tolist()
    ):
        lengths = tuple(filter(None, pattern))
        count = min(
            round(fitted_count),
            *(remaining[length] // lengths.count(length) for length in lengths)
        )
        if count:
            packs.append((lengths, count))
            for length in lengths:
                remaining[length] -= count
    return packs, np.array(remaining)
