"""Tests for the pivot-distance index, checked against brute-force top-k search."""

import math

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.pivot_search import Cell, PivotIndex, quantize_embeddings
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpora import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, query_rows, k):
    top_k = []
    for query_id, query in sorted(query_rows):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_k += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return top_k


def generate_points(shape):
    rng = np.random.default_rng(4)
    if shape == "clustered":
        return rng.integers(-900, 900, (12, 6))[np.arange(1500) % 12] + rng.integers(
            -20, 20, (1500, 6)
        )
    if shape == "of unequal lengths":
        return rng.integers(-9, 9, (1500, 3)) * rng.integers(1, 500, (1500, 1))
    if shape == "huge":
        return rng.integers(2**30, 2**30 + 3, (300, 3))
    return rng.integers(-1, 2, (1500, 2))


@pytest.mark.parametrize(
    "shape", ["clustered", "of unequal lengths", "huge", "mostly tied"]
)
def test_search_matches_brute_force(table, shape):
    rows = list(enumerate(generate_points(shape).tolist()))
    index = PivotIndex.build(table(VECTOR_SCHEMA, *rows), cell_components=300)
    neighbors_df = index.search(table(VECTOR_SCHEMA, *rows[::20]), k=7)
    assert sorted(collect_rows(neighbors_df)) == brute_force_top_k(rows, rows[::20], 7)


@pytest.mark.parametrize(
    ("indexed", "asked"), [(127, 2**31), (128, 32_767), (2**40, 32_768)]
)
def test_handles_components_at_integer_type_boundaries(table, indexed, asked):
    rows = [(1, [indexed]), (2, [-indexed]), (3, [1])]
    query_rows = [(8, [asked]), (9, [-asked])]
    neighbors_df = PivotIndex.build(table(VECTOR_SCHEMA, *rows)).search(
        table(VECTOR_SCHEMA, *query_rows)
    )
    assert sorted(collect_rows(neighbors_df)) == brute_force_top_k(rows, query_rows, 10)


def test_prunes_annuli_beyond_bound():
    angles = np.linspace(0, math.pi, 20_000)
    vectors = (np.column_stack([np.cos(angles), np.sin(angles)]) * 10**6).astype(
        np.int64
    )
    cell = Cell(vectors[0].astype(float), np.arange(len(vectors)), vectors)
    neighbors = cell.search(
        np.array([-1]), np.array([-(2**63)]), vectors[5000:5001], k=5
    )
    assert (
        neighbors["score"].tolist() == sorted(vectors @ vectors[5000], reverse=True)[:5]
    )
    assert cell.compared < len(vectors) / 20


def test_handles_edge_case_vectors(table):
    valid_rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [-1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantize_embeddings(
        add_conflicting_columns(
            table("vec_id long, embedding array<float>", *valid_rows, *invalid_rows)
        )
    )
    quantized_rows = [
        (1, [512, -1]),
        (2, [1024]),
        (2, [1024]),
        (3, []),
        (4, [-1024, 1024, 9216]),
    ]
    assert sorted(collect_rows(vectors_df)) == quantized_rows
    assert sorted(
        collect_rows(PivotIndex.build(vectors_df).search(vectors_df))
    ) == brute_force_top_k(quantized_rows, dict(quantized_rows).items(), 10)


def test_empty_index_or_queries_return_no_rows(table):
    vectors_df = table(VECTOR_SCHEMA, (1, [1]), (2, [2]))
    empty_df = table(VECTOR_SCHEMA)
    assert (
        collect_rows(PivotIndex.build(empty_df).search(vectors_df))
        == collect_rows(PivotIndex.build(vectors_df).search(empty_df))
        == []
    )


def test_query_matches_reference_sql(spark, typical_dir):
    sql = queries.get_query_sql("nearest_embeddings")
    assert_matches_sql(queries.nearest_embeddings(spark, typical_dir), typical_dir, sql)
