"""Word shingle sets, with MinHash sketches and exact Jaccard comparison of a few hundred sets at a time."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
)
from skyledger.llm.batches import slice_texts
from skyledger.llm.words import Words

SKETCH_SIZE = 128
TOKEN_DTYPE = np.dtype("<u2")

_PERMUTATIONS = (
    splitmix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts. The hashes of text ``i`` start at offset ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from texts, lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
        """
        hashes, sizes = zip(
            *(
                _hash_distinct_shingles(texts[chunk], shingle_words)
                for chunk in slice_texts(texts)
            )
        )
        return cls(np.concatenate(hashes), counts_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, stop: int) -> "ShingleSets":
        offsets = self.bounds[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit sums per set. Equal sets have equal fingerprints."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum(
            [self.hashes, splitmix64(self.hashes)], axis=1, out=prefix_sums[:, 1:]
        )
        return np.diff(prefix_sums[:, self.bounds]).T

    def sketches(self) -> np.ndarray:
        """Return the MinHash sketch of each set: a 16-bit token for the minimum hash under each permutation."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        values = self.hashes.astype(np.uint32)
        min_hashes = np.zeros((SKETCH_SIZE, len(self.sizes)), np.uint32)
        for row, multiplier in zip(min_hashes, _PERMUTATIONS):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        return splitmix64(min_hashes.T.astype(np.uint64)).astype(TOKEN_DTYPE)

    def similar(self, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix marking the pairs of sets whose Jaccard similarity is at least ``threshold``."""
        intersection_sizes = self._intersections()
        union_sizes = self.sizes[:, None] + self.sizes - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def _intersections(self) -> np.ndarray:
        """Compute exact pairwise intersection sizes from the incidence matrix of shingles shared by multiple sets."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        run_offsets = find_run_offsets(self.hashes[order])
        doc_freqs = np.diff(run_offsets)
        starts = run_offsets[:-1][doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        set_ids = offsets_to_run_ids(self.bounds)[order]
        intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
        block_size = max(_MATRIX_CELLS // n_sets, 1)
        for offset in range(0, len(starts), block_size):
            counts = doc_freqs[offset : offset + block_size]
            incidence = np.zeros((n_sets, len(counts)), np.float32)
            incidence[
                set_ids[concat_ranges(starts[offset : offset + block_size], counts)],
                offsets_to_run_ids(counts_to_offsets(counts)),
            ] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection_sizes, self.sizes)
        return intersection_sizes


def _hash_distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.exact(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = words.span_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(counts_to_offsets(is_first[:-1])[offsets])
