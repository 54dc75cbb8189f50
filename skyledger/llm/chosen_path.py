"""Chosen Path trees over MinHash sketches (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1 / threshold sketch positions on average, and has one child per token that its
documents have at those positions. Two documents at the similarity threshold then share one child in
expectation, so their collision probability decays slowly with depth, while that of less similar pairs
decays geometrically. The sampled positions are derived from the node id, so each document's paths can
be computed independently.

All documents descend to ``INITIAL_DEPTH``, and only those in large nodes go deeper. Deeper nodes sample enough
positions to retain any pair of sketches that would pass the final filter, so the recall holds at every depth.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    offsets_to_run_ids,
    concat_ranges,
)
from skyledger.llm.shingles import SKETCH_SIZE

INITIAL_DEPTH = 5
MAX_TREES = 500
# The collision probability converges well before this depth.
_UNBOUNDED_DEPTH = 200


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees, enough for a pair with similarity ``threshold`` to collide with probability ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1."
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a pair to be verified exactly; uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    @cached_property
    def n_trees(self) -> int:
        for n_trees in range(1, MAX_TREES + 1):
            if self.recall_with(n_trees, _UNBOUNDED_DEPTH) >= self.recall:
                return n_trees
        raise ValueError(
            f"A recall of {self.recall} needs more than {MAX_TREES} trees."
        )

    def recall_with(self, n_trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` and passes the sketch filter."""
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        collision_prob = np.ones(SKETCH_SIZE + 1)
        for min_branches, extra_prob in map(self._branching, reversed(range(depth))):
            miss_prob = 1 - agreement * collision_prob
            collision_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        detection_prob = self._agreement_chances * (1 - (1 - collision_prob) ** n_trees)
        return float(detection_prob[self.least_agreement :].sum())

    def roots(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.n_trees + 1, dtype=np.uint64))

    def descend(
        self, sketches: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each (sketch row, node) pair through ``levels`` and return the rows and nodes reached."""
        for min_branches, extra_prob in map(self._branching, levels):
            n_branches = int(min_branches) + (
                splitmix64(nodes) >> 40 < extra_prob * (1 << 24)
            )
            parent = offsets_to_run_ids(counts_to_offsets(n_branches))
            rows, nodes = rows[parent], nodes[parent]
            branch_hash = splitmix64(
                nodes
                + concat_ranges(np.ones_like(n_branches), n_branches).view(np.uint64)
            )
            nodes = splitmix64(
                branch_hash ^ sketches[rows, (branch_hash % SKETCH_SIZE).view(np.int64)]
            )
        return rows, nodes

    def _branching(self, level: int) -> tuple[float, float]:
        """Return the minimum number of positions a node samples at ``level`` and the probability of one more."""
        min_similarity = (
            self.threshold
            if level < INITIAL_DEPTH
            else (self.least_agreement - 2) / SKETCH_SIZE
        )
        return divmod(1 / min_similarity, 1)

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        p, size = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)]
        )
