"""Seed-and-extend alignment for finding approximate matches of short reference texts in long texts.

An inverted index of selected word n-grams maps each seed hit to a reference and a diagonal. Banded
word-level Smith-Waterman alignment then runs around that diagonal, vectorized over a batch's candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.arrays import (
    HashLookup,
    counts_to_offsets,
    splitmix64,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
)
from skyledger.llm.batches import slice_by_size
from skyledger.llm.words import Words

MATCH, MISMATCH, GAP = 2, 1, 1
MAX_SLACK = 128
_CELLS_PER_ROW = 1 << 16
_POSTINGS_AT_ONCE = 1 << 18

# Word ranges are half-open. Text word positions are relative to the whole batch.
ALIGNMENT_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in (
            "text",
            "reference",
            "score",
            "matched",
            "first",
            "stop",
            "reference_first",
            "reference_stop",
        )
    ]
)


@dataclass(frozen=True)
class SeedIndex:
    """Reference word hashes, plus an inverted index from each seed to its (reference, offset) postings."""

    hashes: np.ndarray
    bounds: np.ndarray
    seed_words: int
    seeds: HashLookup
    posting_bounds: np.ndarray
    posting_references: np.ndarray
    posting_offsets: np.ndarray
    slacks: np.ndarray

    @classmethod
    def of(
        cls,
        references: Words,
        seed_words: int,
        first: np.ndarray,
        drift: float,
        *,
        repeats: bool = False
    ) -> "SeedIndex":
        """Index the n-grams starting at the word positions in ``first``, deduplicated per reference.

        The slack (band half-width) is ``drift`` times the reference length, rounded up to a power of two and
        capped at ``MAX_SLACK`` words. A match that drifts further from its seed's diagonal is found in segments.
        With ``repeats``, an n-gram that recurs in a reference is indexed once per window of ``slack // 2`` words.
        """
        hashes = references.span_hashes(first, seed_words)
        ref_ids = references.text_of[first]
        slacks = 2 ** np.ceil(
            np.log2(np.clip(references.counts * drift, 2, MAX_SLACK))
        ).astype(np.int64)
        offsets = first - references.bounds[ref_ids]
        dedup_keys = first - offsets % (slacks[ref_ids] // 2) if repeats else ref_ids
        order = np.lexsort((first, hashes))
        order = order[
            np.union1d(
                find_run_offsets(hashes[order]), find_run_offsets(dedup_keys[order])
            )[:-1]
        ]
        hashes = hashes[order]
        ref_ids = ref_ids[order]
        offsets = offsets[order]
        posting_bounds = find_run_offsets(hashes)
        seeds = HashLookup(hashes[posting_bounds[:-1]])
        return cls(
            references.hashes,
            references.bounds,
            seed_words,
            seeds,
            posting_bounds,
            ref_ids,
            offsets,
            slacks,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def align(self, texts: Words) -> np.ndarray:
        """Return the best banded local alignment for each candidate with a seed hit, deduplicated."""
        return self._aligned(texts, self._candidates(texts, *self._hits(texts)))

    def copies(self, texts: Words, min_scores: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the :meth:`align` results that reach their reference's minimum score. May contain duplicates.

        Hits are processed in chunks to bound memory use when a seed occurs in many references.
        """
        hits = self._hits(texts)
        for chunk in slice_by_size(hits[2], _POSTINGS_AT_ONCE):
            candidates = self._candidates(texts, *hits[:, chunk])
            is_viable = self._ceilings(texts, *candidates) >= min_scores[candidates[1]]
            alignments = self._aligned(texts, candidates[:, is_viable])
            yield alignments[alignments["score"] >= min_scores[alignments["reference"]]]

    def _aligned(self, texts: Words, candidates: np.ndarray) -> np.ndarray:
        results = [np.empty(0, ALIGNMENT_DTYPE)]
        slacks = self.slacks[candidates[1]]
        for slack in np.unique(slacks).tolist():
            group = candidates[:, slacks == slack]
            step = _CELLS_PER_ROW // (2 * slack + 1)
            results += [
                self._banded(texts, *group[:, i : i + step], slack)
                for i in range(0, group.shape[1], step)
            ]
        alignments = np.concatenate(results)
        return np.unique(alignments[alignments["score"] > 0])

    def _hits(self, texts: Words) -> np.ndarray:
        """Return one column per seed hit: its word position, first posting index and posting count."""
        positions, hashes = texts.grams(self.seed_words)
        hits, seed_ids = self.seeds.find(hashes)
        starts = self.posting_bounds[seed_ids]
        return np.stack(
            [positions[hits], starts, self.posting_bounds[seed_ids + 1] - starts]
        )

    def _candidates(
        self, texts: Words, first: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return distinct (text, reference, diagonal) columns, with diagonals bucketed by half the slack."""
        first = np.repeat(first, counts)
        postings = concat_ranges(starts, counts)
        text = texts.text_of[first]
        reference = self.posting_references[postings]
        diagonal = first - self.posting_offsets[postings]
        diagonal -= (diagonal - texts.bounds[text]) % (self.slacks[reference] // 2)
        return np.unique(np.stack([text, reference, diagonal]), axis=1)

    @cached_property
    def _vocabularies(self) -> HashLookup:
        return HashLookup(
            np.unique(_compute_word_keys(self.hashes, offsets_to_run_ids(self.bounds)))
        )

    def _ceilings(
        self,
        texts: Words,
        text: np.ndarray,
        reference: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the alignment score within each candidate's band.

        The bound is the best passage score when any word in the reference's vocabulary counts as a match.
        It costs one step per text word, whereas alignment costs one per cell of the band.
        """
        slack = self.slacks[reference]
        starts = np.maximum(diagonal - slack, texts.bounds[text])
        widths = (
            np.minimum(
                diagonal + self.lengths[reference] + slack, texts.bounds[text + 1]
            )
            - starts
        )
        upper_bounds = np.empty(len(text), np.int64)
        for chunk in slice_by_size(widths, _CELLS_PER_ROW):
            offsets = counts_to_offsets(widths[chunk])
            candidate_ids = offsets_to_run_ids(offsets)
            keys = _compute_word_keys(
                texts.hashes[concat_ranges(starts[chunk], widths[chunk])],
                reference[chunk][candidate_ids],
            )
            word_scores = np.full(len(keys), -min(MISMATCH, GAP))
            word_scores[self._vocabularies.find(keys)[0]] = MATCH
            # Shift each candidate's prefix sums below all earlier ones so that no passage spans two candidates.
            sums = np.cumsum(word_scores) - candidate_ids * MATCH * len(word_scores)
            upper_bounds[chunk] = np.maximum.reduceat(
                sums - np.minimum.accumulate(sums - word_scores), offsets[:-1]
            )
        return upper_bounds

    def _banded(
        self,
        texts: Words,
        text: np.ndarray,
        reference: np.ndarray,
        diagonal: np.ndarray,
        slack: int,
    ) -> np.ndarray:
        """Run banded Smith-Waterman one reference word at a time, skipping words whose band is outside the text.

        Each cell packs its score, match count and start cell into one integer, from most to least significant.
        Taking the maximum therefore propagates all three, and no traceback is needed.
        """
        ref_start = np.maximum(texts.bounds[text] - diagonal - slack, 0)
        lengths = (
            np.minimum(
                self.lengths[reference], texts.bounds[text + 1] - diagonal + slack
            )
            - ref_start
        )
        candidates = np.stack(
            [text, reference, ref_start, lengths, diagonal + ref_start - slack]
        )
        text, reference, ref_start, lengths, band_start = candidates[
            :, np.argsort(-lengths)
        ]

        band = np.arange(2 * slack + 1)
        max_length = int(lengths[0])
        match_unit = max_length * len(band)
        score_unit = match_unit * (max_length + 1)
        dtype = (
            np.int64
            if score_unit * MATCH * (max_length + len(band)) < 1 << 62
            else object
        )
        deltas = np.array(
            [-MISMATCH * score_unit, MATCH * score_unit + match_unit], dtype
        )
        gap_penalties = band.astype(dtype) * (GAP * score_unit)

        cells = np.zeros((len(text), len(band)), dtype)
        best = np.zeros(len(text), dtype)
        end_cell = np.zeros(len(text), np.int64)
        for row in range(max_length):
            active = slice(np.count_nonzero(lengths > row))
            position = band_start[active, None] + row + band
            in_bounds = (position >= texts.bounds[text[active], None]) & (
                position < texts.bounds[text[active] + 1, None]
            )
            ref_word = self.hashes[
                self.bounds[reference[active]] + ref_start[active] + row, None
            ]
            is_match = in_bounds & (
                texts.hashes.take(position, mode="clip") == ref_word
            )

            prev_row = cells[active]
            cells = (
                np.where(prev_row >= score_unit, prev_row, row * len(band) + band)
                + deltas[is_match.view(np.uint8)]
            )
            cells[:, :-1] = np.maximum(
                cells[:, :-1], prev_row[:, 1:] - GAP * score_unit
            )
            cells = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties

            column = cells.argmax(axis=1)
            row_max = cells[np.arange(len(cells)), column]
            improved = np.flatnonzero(
                row_max // match_unit > best[active] // match_unit
            )
            best[improved], end_cell[improved] = (
                row_max[improved],
                row * len(band) + column[improved],
            )

        first_row, first_column = np.divmod(
            (best % match_unit).astype(np.int64), len(band)
        )
        last_row, last_column = np.divmod(end_cell, len(band))
        alignments = np.empty(len(text), ALIGNMENT_DTYPE)
        alignments["text"], alignments["reference"] = text, reference
        alignments["score"], alignments["matched"] = (
            best // score_unit,
            best % score_unit // match_unit,
        )
        alignments["reference_first"], alignments["reference_stop"] = (
            ref_start + first_row,
            ref_start + last_row + 1,
        )
        alignments["first"] = band_start + first_row + first_column
        alignments["stop"] = band_start + last_row + last_column + 1
        return alignments


def _compute_word_keys(hashes: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return hashes ^ splitmix64(reference.view(np.uint64))
