"""Tests for substring deduplication with fixed-block anchors, checked against a brute-force sliding window."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.repeats import _AnchorSearch, cut_repeated_spans, deduplicate_spans
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    ROWS_WITH_ID,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)


def brute_force_cut_spans(rows, window_size):
    first_doc_by_window, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        removed_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_mask[start : start + window_size] = [True] * window_size
        remaining_words = tuple(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        results[
            doc_id,
            len(words),
            sum(removed_mask),
            sum(is_removed for is_removed, _ in groupby(removed_mask)),
            remaining_words,
        ] += 1
    return results


def count_document_summaries(result_df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            len(row.repeats),
            tuple((row.text or "").encode().split()),
        )
        for row in result_df.collect()
    )


@pytest.mark.parametrize("size", [1, 4, 13])
def test_matches_brute_force_on_small_vocabulary(corpus, size):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "A"], k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    assert count_document_summaries(
        cut_repeated_spans(corpus(*rows), size)
    ) == brute_force_cut_spans(rows, size)


@pytest.mark.parametrize("size", [13, 50])
def test_detects_minimum_length_repeat_at_every_offset(corpus, size):
    sources = [generate_text(offset, 3 * size).split() for offset in range(size)]
    rows = [(offset, " ".join(words)) for offset, words in enumerate(sources)]
    rows += [
        (100 + offset, " ".join(["x", *words[offset : offset + size]]))
        for offset, words in enumerate(sources)
    ]
    rows += [
        (200 + offset, " ".join(words[offset : offset + size - 1]))
        for offset, words in enumerate(sources)
    ]
    result_df = (
        cut_repeated_spans(corpus(*rows), size).where("n_removed > 0").orderBy("doc_id")
    )
    assert collect_rows(result_df, "doc_id", "repeats") == [
        (100 + offset, [(1, size + 1, offset)]) for offset in range(size)
    ]


def test_handles_edge_case_rows(corpus):
    extra_rows = [
        (9, replace_random_words(LONG_TEXT, 1, 9000)),
        (10, f"{'y' * 99}a b c"),
        (11, f"{'y' * 99}z b c"),
    ]
    result_df = cut_repeated_spans(corpus(*EDGE_CASE_ROWS, *extra_rows), 3)
    assert count_document_summaries(result_df) == brute_force_cut_spans(
        ROWS_WITH_ID + extra_rows, 3
    )


def test_detects_repeats_in_every_slice_of_large_group(corpus):
    words = LONG_TEXT.split()
    same_group_rows = [
        (2, replace_random_words(" ".join(words[part * 9000 :][:40_000]), part, 3000))
        for part in range(8)
    ]
    rows = [(1, LONG_TEXT), *same_group_rows, (2, None), (3, same_group_rows[-1][1])]
    assert count_document_summaries(
        cut_repeated_spans(corpus(*rows), 13)
    ) == brute_force_cut_spans(rows, 13)


def test_probe_peak_memory_is_bounded_relative_to_input_size():
    group = pa.table(
        {"group": [0] * 24, "text": [f"{i} {LONG_TEXT}" for i in range(24)]}
    )
    tracemalloc.start()
    try:
        _AnchorSearch(13, 100).probes(group)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * group.nbytes


def test_preserves_other_columns_and_whitespace_and_drops_fully_duplicated_documents(
    corpus,
):
    rows = [(1, "p q r"), (2, " a\n\nb p  q\tr\nc "), (3, "p q r"), (4, None), (5, " ")]
    docs = corpus(*rows).selectExpr(
        "*",
        "99 AS n_chars",
        "TIMESTAMP '2024-03-31 01:30' AS seen",
        "map(1, 2) AS tags",
    )
    deduped_df = deduplicate_spans(docs, 3)
    assert deduped_df.dtypes == docs.dtypes
    deduped_df = deduped_df.orderBy("doc_id")
    passthrough_df = docs.where("doc_id != 3").drop("text", "n_chars")
    assert collect_rows(deduped_df, "text", "n_chars") == [
        ("p q r", 99),
        (" a\n\nb c ", 8),
        (None, 99),
        (" ", 99),
    ]
    assert collect_rows(deduped_df.drop("text", "n_chars")) == collect_rows(
        passthrough_df
    )


def test_empty_input_returns_no_rows(corpus):
    assert collect_rows(cut_repeated_spans(corpus())) == []


def test_query_matches_reference_sql(spark, typical_dir):
    sql = queries.get_query_sql("repeated_passages")
    assert_matches_sql(queries.repeated_passages(spark, typical_dir), typical_dir, sql)
