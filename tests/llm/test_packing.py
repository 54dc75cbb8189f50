"""Tests that sequence packing places each piece exactly once, leaves no gaps and uses few sequences."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.packing import assemble_sequences, pack_pieces, split_into_pieces
from skyledger.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packs,
)
from skyledger.llm.tokenizing import resolve_tokenizer_path
from tests.comparison import collect_row_counts, collect_rows
from tests.llm.corpora import ROWS_WITH_ID, EDGE_CASE_ROWS, add_conflicting_columns
from tests.llm.vocabularies import BYTE_BPE_FILE, reference_token_ids


def count_sequences(packs):
    return sum(count for _, count in packs)


def assert_no_gaps(packed_df, capacity):
    """Assert that offsets and sequence IDs are contiguous and each sequence fits; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(sequence_lengths) == [
        *range(len(sequence_lengths))
    ]
    return len(sequence_lengths)


def test_enumerates_all_patterns_that_fill_a_sequence():
    lengths = [20, 13, 10, 7, 6, 5, 3, 1]
    expected = {
        triple
        for triple in combinations_with_replacement([*lengths, 0], 3)
        if sum(triple) == 20
    }
    assert (
        set(map(tuple, enumerate_full_patterns(np.bincount(lengths)).T.tolist()))
        == expected
    )


def test_pattern_fit_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    patterns, counts = fit_pattern_counts(enumerate_full_patterns(histogram), histogram)
    assert (patterns.T.tolist(), counts.tolist()) == (
        [[4, 3, 3]],
        [pytest.approx(1000)],
    )
    assert (
        count_sequences(plan_packs(histogram))
        == 1000
        < count_sequences(pack_best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize(
    ("typical", "scale"), [(5, 1), (150, 1), (150, 10**7), (400, 1)]
)
def test_plan_covers_histogram_and_is_comparable_to_best_fit(typical, scale):
    lengths = (
        np.random.default_rng(typical)
        .lognormal(math.log(typical), 0.8, 20_000)
        .astype(int)
        .clip(1, 512)
    )
    histogram = np.bincount(lengths, minlength=513) * scale
    packs = plan_packs(histogram)
    packed_histogram = np.zeros_like(histogram)
    for pattern, count in packs:
        assert sum(pattern) <= 512
        np.add.at(packed_histogram, list(pattern), count)
    assert np.array_equal(packed_histogram, histogram)
    assert count_sequences(packs) <= 1.003 * count_sequences(
        pack_best_fit_decreasing(histogram)
    )


def test_edge_case_rows_round_trip_through_sequences(corpus):
    packed_df = pack_pieces(
        split_into_pieces(
            corpus(*EDGE_CASE_ROWS), resolve_tokenizer_path(BYTE_BPE_FILE), 0, 500
        ),
        500,
    )
    assert_no_gaps(packed_df, 500)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = Counter(
        (
            piece.doc_id,
            piece.piece,
            piece.start,
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length],
        )
        for piece in packed_df.collect()
    )
    expected = Counter()
    for (doc_id, _), token_ids in zip(
        ROWS_WITH_ID,
        reference_token_ids(BYTE_BPE_FILE, [text for _, text in ROWS_WITH_ID], 0),
    ):
        split_points = range((len(token_ids) - 1) % 500 + 1, len(token_ids), 500)
        pieces = enumerate(zip([0, *split_points], np.split(token_ids, split_points)))
        expected.update(
            (doc_id, piece_index, start, piece.tobytes())
            for piece_index, (start, piece) in pieces
        )
    assert actual == expected


def test_packing_long_sequences_preserves_columns_and_is_partition_independent(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 977 % 9000 AS length", "'' AS offset"
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), 9001)
    assert assert_no_gaps(packed_df, 9001) <= 153
    assert set(collect_rows(packed_df, "row", "size", "rank")) == {
        ("own row", "own size", "own rank")
    }
    assert collect_row_counts(
        pack_pieces(add_conflicting_columns(pieces_df).repartition(3), 9001)
    ) == collect_row_counts(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(table, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(table("doc_id long, piece int, length long", (1, 0, length)), 10)


def test_empty_input_returns_no_rows(corpus):
    assert (
        collect_rows(
            assemble_sequences(
                pack_pieces(
                    split_into_pieces(
                        corpus(), resolve_tokenizer_path(BYTE_BPE_FILE), 0
                    )
                )
            )
        )
        == []
    )


def test_query_sequence_count_is_near_optimal(spark, typical_dir):
    packed_df = queries.packed_sequences(spark, typical_dir)
    assert assert_no_gaps(packed_df, 2048) <= 1.005 * math.ceil(
        packed_df.groupBy().sum("length").first()[0] / 2048
    )
