"""Detect license text in documents using winnowed fingerprints and banded alignment.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003): in each sliding window of
word n-grams, only the one with the minimum hash is indexed. Any passage of
``NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1`` words that a document shares with a template therefore contains a
fingerprint and is aligned against that template.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.alignment import SeedIndex
from skyledger.llm.arrays import find_run_offsets, sliding_window_argmin
from skyledger.llm.batches import make_text_udf
from skyledger.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from skyledger.llm.words import Words

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 3
MAX_TEMPLATE_CHARS = 32 << 20

_MATCH_FIELDS = {
    "license": pa.string(),
    "template": pa.int32(),
    "coverage": pa.float64(),
    "matched_words": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace ``matches`` (template matches in the full text) and ``licenses`` (sorted distinct names).

    Each match has a ``license``, a ``template`` index, ``coverage`` (the fraction of the template's words
    that align), ``matched_words``, and ``start`` and ``end`` character offsets. Matching ignores case,
    punctuation and line breaks. Among overlapping matches the highest score wins, with ties broken by
    higher coverage and then by template order.

    Null and empty texts have no matches. All rows and other columns are preserved, empty input produces
    empty output, and no shuffle is required.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are sent to every task, and may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    scan_udf = make_text_udf(
        docs.sparkSession,
        LicenseScanner(templates, min_coverage).scan,
        from_arrow_type(_MATCHES_TYPE),
    )
    license_names = F.array_sort(F.array_distinct(F.col("matches")["license"]))
    return docs.withColumn("matches", scan_udf("text")).withColumn(
        "licenses", license_names
    )


def winnow_ngrams(words: Words) -> np.ndarray:
    """Return the start word index of the minimum-hash n-gram in each window.

    A text shorter than one window contributes its minimum-hash n-gram.
    """
    starts, hashes = words.grams(NGRAM_SIZE)
    return starts[
        sliding_window_argmin(
            hashes, find_run_offsets(words.text_of[starts]), WINNOW_WINDOW_SIZE
        )
    ]


class LicenseScanner:
    """Match texts against an index of license templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = _tokenize_casefolded([template.text for template in templates])
        if (words.counts < NGRAM_SIZE).any():
            raise ValueError(f"Every template needs at least {NGRAM_SIZE} words.")
        self._index = SeedIndex.of(words, NGRAM_SIZE, winnow_ngrams(words), drift=0.25)
        self._licenses = [template.license for template in templates]
        self._marks = [
            [
                _tokenize_casefolded([phrase]).hashes.tobytes()
                for phrase in template.marks
            ]
            for template in templates
        ]
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        alignments = self._index.align(words)
        coverage = alignments["matched"] / self._index.lengths[alignments["reference"]]
        order = np.lexsort((alignments["reference"], -coverage, -alignments["score"]))
        selected = self._without_overlaps(
            words, alignments, order[coverage[order] >= self._min_coverage]
        )

        matches = [[] for _ in range(len(texts))]
        spans = zip(
            *words.characters(
                alignments["first"][selected], alignments["stop"][selected]
            )
        )
        for match, match_coverage, span in zip(
            alignments[selected], coverage[selected], spans
        ):
            template_idx = match["reference"]
            matches[match["text"]].append(
                (
                    self._licenses[template_idx],
                    template_idx,
                    match_coverage,
                    match["matched"],
                    *span,
                )
            )
        return pa.array(matches, _MATCHES_TYPE)

    def _without_overlaps(
        self, words: Words, alignments: np.ndarray, ranked_indices: np.ndarray
    ) -> list[int]:
        """Greedily select non-overlapping alignments that contain their required phrases, best first.

        Returns their indices sorted by position.
        """
        is_covered = np.zeros(len(words.hashes), bool)
        selected = []
        for idx in ranked_indices.tolist():
            span = slice(alignments["first"][idx], alignments["stop"][idx])
            passage = words.hashes[span].tobytes()
            if not is_covered[span].any() and all(
                phrase in passage
                for phrase in self._marks[alignments["reference"][idx]]
            ):
                is_covered[span] = True
                selected.append(idx)
        return sorted(selected, key=alignments["first"].__getitem__)


def _tokenize_casefolded(texts: list[str]) -> Words:
    return Words.folded(pa.array(texts, pa.string()))
