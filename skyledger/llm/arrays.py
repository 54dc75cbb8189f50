"""NumPy helpers for hashing and for ragged arrays stored as concatenated runs with offsets."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sliding_window_argmin(
    values: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima in each run. A short run counts as one window."""
    is_minimum = np.zeros(len(values), bool)
    for start, stop in pairwise(offsets.tolist()):
        windows = sliding_window_view(
            values[start:stop], min(window_size, stop - start)
        )
        is_minimum[start + np.arange(len(windows)) + windows.argmin(axis=1)] = True
    return np.flatnonzero(is_minimum)


class HashLookup:
    """Binary search over sorted hashes, with a bitmap of their low bits to filter out most misses first."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._present = np.zeros(
            1 << min(24, (16 * len(sorted_hashes)).bit_length()), bool
        )
        self._present[self._slots(sorted_hashes)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries and the first position of each in the sorted hashes."""
        candidates = np.flatnonzero(self._present[self._slots(queries)])
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)
