"""Tests for banded alignment and the license scanning and benchmark decontamination built on it."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import alignment, queries
from skyledger.llm.alignment import GAP, MATCH, MISMATCH, SeedIndex
from skyledger.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from skyledger.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from skyledger.llm.licenses import (
    NGRAM_SIZE,
    WINNOW_WINDOW_SIZE,
    LicenseScanner,
    winnow_ngrams,
    with_licenses,
)
from skyledger.llm.words import Words
from tests.comparison import assert_matches_sql, collect_row_counts, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

MIT_GRANT = DEFAULT_TEMPLATES[1].text


def folded(*texts):
    return Words.folded(pa.array(texts))


def smith_waterman(first, second):
    scores = np.zeros((len(first) + 1, len(second) + 1), int)
    for row, column in product(range(len(first)), range(len(second))):
        diagonal = scores[row, column] + (
            MATCH if first[row] == second[column] else -MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] - GAP, scores[row + 1, column] - GAP
        )
    return scores.max()


def test_wide_band_matches_full_alignment_score_and_span():
    rng = random.Random(8)
    reference, *texts = (rng.choices("abc", k=rng.randrange(20, 35)) for _ in range(60))
    reference_words = folded(" ".join(reference))
    passages = folded(*map(" ".join, texts))
    alignments = SeedIndex.of(
        reference_words, 2, reference_words.grams(2)[0], drift=4
    ).align(passages)
    for i, text in enumerate(texts):
        best = np.sort(alignments[alignments["text"] == i], order="score")[-1]
        text_span = text[
            best["first"] - passages.bounds[i] : best["stop"] - passages.bounds[i]
        ]
        reference_span = reference[best["reference_first"] : best["reference_stop"]]
        assert (
            best["score"]
            == smith_waterman(reference, text)
            == smith_waterman(reference_span, text_span)
        )
        assert (reference_span[0], reference_span[-1]) == (text_span[0], text_span[-1])


@pytest.mark.parametrize("postings_at_once", [50, 10**6])
def test_score_pruning_and_hit_batching_preserve_alignments(
    monkeypatch, postings_at_once
):
    monkeypatch.setattr(alignment, "_POSTINGS_AT_ONCE", postings_at_once)
    rng = random.Random(3)
    vocabulary = generate_text(1, 40).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(200)]
    reference_words = folded(*texts[:30])
    passages = folded(*texts[20:])
    min_scores = np.arange(30) % 6 + 4
    index = SeedIndex.of(reference_words, 2, reference_words.grams(2)[0], drift=0.5)
    alignments = index.align(passages)
    expected = alignments[alignments["score"] >= min_scores[alignments["reference"]]]
    assert 0 < len(expected) < len(alignments)
    assert (
        np.unique(np.concatenate(list(index.copies(passages, min_scores)))).tolist()
        == expected.tolist()
    )


def test_winnowing_covers_every_window_with_fewer_fingerprints():
    positions = winnow_ngrams(folded(generate_text(1, 500)))
    assert np.diff([-1, *positions, 500 - NGRAM_SIZE + 1]).max() <= WINNOW_WINDOW_SIZE
    assert len(positions) < 300


def test_scanner_distinguishes_similar_license_templates():
    texts = [
        f"Ünï {generate_text(1, 9)}\n{template.text.upper()}\n{generate_text(2, 9)}"
        for template in DEFAULT_TEMPLATES
    ]
    matches = LicenseScanner(DEFAULT_TEMPLATES, 0.8).scan(pa.array(texts)).to_pylist()
    for template, text, (match,) in zip(DEFAULT_TEMPLATES, texts, matches):
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip(".")


def test_coverage_is_fraction_of_template_words_matched():
    words = generate_text(5, 100).split()
    edited_text = " ".join(
        [*words[:20], "by", "the", "way", *words[20:50], "other", *words[56:]]
    )
    scanner = LicenseScanner([LicenseTemplate("Made-Up", " ".join(words))], 0.8)
    (match,), fragment_matches = scanner.scan(
        pa.array([edited_text, " ".join(words[:70])])
    ).to_pylist()
    assert (match["coverage"], match["start"], match["end"], fragment_matches) == (
        0.94,
        0,
        len(edited_text),
        [],
    )


def test_license_scan_handles_edge_case_rows(corpus):
    notices = [
        (20, f"{LONG_TEXT} {MIT_GRANT} All rights reserved. “All rights reserved”"),
        (21, "Released under the Fictional License; all rights are reserved."),
    ]
    docs = corpus(*EDGE_CASE_ROWS, *notices)
    scanned_df = with_licenses(docs)
    assert collect_row_counts(
        scanned_df.drop("matches", "licenses")
    ) == collect_row_counts(docs.drop("matches"))
    matched_df = scanned_df.where("size(matches) > 0").selectExpr(
        "doc_id", "licenses", "size(matches)"
    )
    assert collect_rows(matched_df) == [(20, ["All-Rights-Reserved", "MIT"], 3)]
    assert collect_rows(with_licenses(corpus())) == []


def test_license_scan_query_finds_notices(spark, typical_dir):
    notices = """
        VALUES ('MIT', 'MIT License'), ('Apache-2.0', 'Apache License'), ('CC-BY-NC-4.0', 'CC BY-NC 4.0'),
            ('GPL-3.0', 'Public License, version 3'), ('All-Rights-Reserved', 'All rights reserved')
    """
    sql = f"SELECT doc_id, license FROM documents LEFT JOIN ({notices}) AS n (license, mark) ON contains(text, mark)"
    assert_matches_sql(
        queries.license_scan(spark, typical_dir).select("doc_id", "license"),
        typical_dir,
        sql,
    )


@pytest.fixture(scope="module")
def benchmark(table):
    return lambda *rows: add_conflicting_columns(
        table("item_id long, text string", *rows)
    )


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_detects_edited_copies_and_ignores_clean_documents(
    corpus, benchmark, block_bytes
):
    item = generate_text(1, 40)
    words = item.split()
    passages = {
        1: item.upper().replace(" ", ", "),
        2: " ".join(
            word if position % 4 else "changed"
            for position, word in enumerate(words, 1)
        ),
        3: " ".join([*words[:10], "an", "added", "aside", *words[10:25], *words[28:]]),
        4: " ".join(words[20:34]),
        5: " ".join(words[:8]),
        6: " ".join(sorted(words)),
    }
    docs = corpus(
        *(
            (doc_id, f"Ünï {text} {generate_text(doc_id + 10, 50)}")
            for doc_id, text in passages.items()
        )
    )
    overlaps_df = find_benchmark_overlaps(
        docs, benchmark((7, item), (8, generate_text(2, 40))), block_bytes=block_bytes
    )
    assert collect_rows(
        overlaps_df.orderBy("doc_id"),
        "doc_id",
        "item_id",
        "score",
        "matched_words",
        "start",
    ) == [
        (1, 7, 80, 40, 4),
        (2, 7, 51, 30, 4),
        (3, 7, 68, 37, 4),
        (4, 7, 28, 14, 4),
    ]


def test_detects_item_that_dominates_corpus(corpus, benchmark):
    item = generate_text(1, 30)
    docs = corpus(*((seed, replace_random_words(item, seed, 2)) for seed in range(200)))
    assert find_benchmark_overlaps(docs, benchmark((1, item))).count() == 200


@pytest.mark.parametrize("intact, score", [(3, 51), (4, 57), (5, 62)])
def test_detects_copy_with_short_runs_of_common_words_at_any_corpus_size(
    corpus, benchmark, intact, score
):
    item = generate_text(1, 40)
    # Synthetic edited copy, plus synthetic filler documents that make each of its words frequent.
    words = [
        word if position % (intact + 1) else "changed"
        for position, word in enumerate(item.split(), 1)
    ]
    copy_row = (0, " ".join(words))
    filler_rows = [(doc_id, f"{word} " * 3000) for doc_id, word in enumerate(words, 1)]
    for docs in (corpus(copy_row), corpus(copy_row, *filler_rows)):
        assert collect_rows(
            find_benchmark_overlaps(docs, benchmark((7, item))), "doc_id", "score"
        ) == [(0, score)]


def test_detects_copy_whose_unedited_runs_all_occur_earlier_in_item(corpus, benchmark):
    words = generate_text(1, 40).split()
    runs = [" ".join(words[start : start + 3]) for start in range(0, 40, 4)]
    item = " ".join([*reversed(runs), generate_text(2, 300), *words])
    # Synthetic edited copy of the item's suffix.
    edited_copy = " changed ".join(runs)
    assert collect_rows(
        find_benchmark_overlaps(corpus((1, edited_copy)), benchmark((7, item))),
        "doc_id",
        "score",
    ) == [(1, 51)]


@pytest.mark.parametrize("holders", [17, 300])
def test_shared_passage_matches_every_item_containing_it(corpus, benchmark, holders):
    context = generate_text(1, 50)
    items = benchmark(
        *(
            (item_id, f"{context} {generate_text(item_id + 10, 8)}")
            for item_id in range(holders)
        )
    )
    docs = corpus(
        (1, f"{generate_text(2, 30)} {context} {generate_text(3, 30)}"),
        (2, generate_text(4, 100)),
    )
    overlaps_df = find_benchmark_overlaps(docs, items).orderBy("item_id")
    assert collect_rows(overlaps_df, "doc_id", "item_id", "score") == [
        (1, item_id, 100) for item_id in range(holders)
    ]
    assert collect_rows(drop_contaminated(docs, items), "doc_id") == [(2,)]


def test_any_part_of_duplicated_item_matches_every_item_id(corpus, benchmark):
    item = generate_text(1, 60)
    other_item = generate_text(2, 20)
    parts = [" ".join(item.split()[start : start + 15]) for start in range(0, 60, 15)]
    items = benchmark(
        *((item_id, item.upper() if item_id % 2 else item) for item_id in range(40)),
        (40, other_item),
    )
    overlaps_df = find_benchmark_overlaps(
        corpus(*enumerate([*parts, other_item])), items
    ).orderBy("doc_id", "item_id")
    assert collect_rows(overlaps_df, "doc_id", "item_id", "score") == [
        *product(range(4), range(40), [30]),
        (4, 40, 40),
    ]


def test_overlap_detection_handles_edge_case_rows(corpus, benchmark):
    tail = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one id"),
        (4, "said twice over"),
        (4, "said twice over"),
        (5, tail),
        (None, tail),
    ]
    overlaps_df = find_benchmark_overlaps(
        corpus(*EDGE_CASE_ROWS, (9, f"{tail} and {tail}")),
        benchmark(*items, (6, "no id at all")),
    )
    assert collect_rows(overlaps_df.orderBy("doc_id"), "doc_id", "item_id", "end") == [
        (5, 5, len(LONG_TEXT)),
        (7, 4, 15),
        (9, 5, len(tail)),
        (2**63 - 1, 4, 15),
    ]


def test_detects_passage_from_middle_of_long_item(corpus, benchmark):
    passage = " ".join(LONG_TEXT.split()[70_000:70_030])
    overlaps_df = find_benchmark_overlaps(
        corpus((1, f"before {passage} after")), benchmark((1, LONG_TEXT))
    )
    assert collect_rows(overlaps_df, "matched_words", "item_words", "start", "end") == [
        (30, 120_000, 7, 7 + len(passage))
    ]


def test_empty_corpus_or_benchmark_has_no_overlaps(corpus, benchmark):
    assert (
        collect_rows(find_benchmark_overlaps(corpus(), benchmark((1, "a b c")))) == []
    )
    assert (
        collect_rows(find_benchmark_overlaps(corpus((1, "a b c")), benchmark())) == []
    )
