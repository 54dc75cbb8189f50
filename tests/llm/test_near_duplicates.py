"""Tests for the Chosen Path similarity join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_duplicates, queries
from skyledger.llm.chosen_path import ChosenPathForest
from skyledger.llm.components import connected_components
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.shingles import ShingleSets
from tests.comparison import assert_matches_sql, collect_row_counts, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_duplicate_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return Counter(
        (node, len(shingles[node]), component_id, node == component_id)
        for node, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )


@pytest.mark.parametrize(("size", "block_docs"), [(2, 256), (5, 6)])
def test_matches_brute_force_on_clusters_chains_and_near_misses(
    corpus, size, block_docs
):
    cluster = [
        replace_random_words(generate_text(1, 200), seed, seed % 8 * (6 // size))
        for seed in range(70)
    ]
    near_misses = [
        replace_random_words(generate_text(2, 200), seed, 14 // size + 1)
        for seed in range(40)
    ]
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 20 // size))
    texts = [
        *cluster,
        *near_misses,
        *chain,
        chain[0].upper(),
        *(generate_text(seed, 30) for seed in range(10, 30)),
    ]
    rows = list(zip(random.Random(size).sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(corpus(*rows), size, block_docs=block_docs)
    assert collect_row_counts(groups_df) == brute_force_duplicate_groups(rows, size)


def test_boilerplate_heavy_nodes_split_deeper_without_losing_pairs(corpus, monkeypatch):
    originals = [
        f"{generate_text(0, 60)} {generate_text(seed, 40)}" for seed in range(1, 151)
    ]
    rows = list(
        enumerate(
            [
                *originals,
                *(
                    replace_random_words(text, seed, 5)
                    for seed, text in enumerate(originals[::5])
                ),
            ]
        )
    )
    depths = []
    original_descended = near_duplicates._descended
    monkeypatch.setattr(
        near_duplicates,
        "_descended",
        lambda *args: depths.append(args[2].stop) or original_descended(*args),
    )
    assert collect_row_counts(
        find_near_duplicate_groups(corpus(*rows), 2, block_docs=6)
    ) == brute_force_duplicate_groups(rows, 2)
    assert max(depths) > 8


def test_cluster_is_linked_without_visits_when_lowest_id_is_an_outlier(
    corpus, monkeypatch
):
    original = generate_text(1, 200)
    outlier = " ".join([*original.split()[:160], generate_text(2, 40)])
    visit_dfs = []
    original_visits = near_duplicates._visits
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
    )
    docs = corpus(
        (0, outlier),
        *((seed, replace_random_words(original, seed, 1)) for seed in range(1, 400)),
    )
    assert collect_row_counts(
        find_near_duplicate_groups(docs, block_docs=16), "component_id"
    ) == {(0,): 1, (1,): 399}
    assert visit_dfs[0].where("doc_id != 0").isEmpty()


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(corpus):
    boundary_rows = [
        (20, "a b c d e f"),
        (21, "A B\tC D\nE"),
        (22, "b c d e f g"),
        (23, "É x"),
        (24, "é x"),
    ]
    groups_df = find_near_duplicate_groups(
        corpus(
            *EDGE_CASE_ROWS,
            *boundary_rows,
            (30, replace_random_words(LONG_TEXT, 1, 500)),
        ),
        2,
    )
    assert collect_rows(
        groups_df.where("NOT kept").orderBy("doc_id"), "doc_id", "component_id"
    ) == [
        (21, 20),
        (30, 5),
        (2**63 - 1, 7),
    ]
    shingle_counts = collect_rows(
        groups_df.where("doc_id < 9 AND doc_id != 5").orderBy("doc_id"),
        "doc_id",
        "n_shingles",
    )
    assert shingle_counts == [
        (-5, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 5),
        (6, 1),
        (7, 2),
        (8, 1),
    ]
    assert groups_df.count() == 16


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicate_groups(corpus()).isEmpty()


def test_forest_achieves_expected_recall_at_threshold():
    n_pairs = 2000
    forest = ChosenPathForest(0.8, 0.95)
    words_by_pair = [
        [f"{pair}w{position}" for position in range(100)] for pair in range(n_pairs)
    ]
    texts = [
        " ".join(side) for words in words_by_pair for side in (words[:90], words[10:])
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches()
    starts = np.repeat(np.arange(len(texts)), forest.n_trees), np.tile(
        forest.roots(), len(texts)
    )
    rows, nodes = forest.descend(sketches, *starts, range(12))
    colliding_pairs = {
        pair
        for (pair, _), count in Counter(
            zip((rows // 2).tolist(), nodes.tolist())
        ).items()
        if count == 2
    }
    similar_pairs = np.flatnonzero(
        (sketches[::2] == sketches[1::2]).sum(axis=1) >= forest.least_agreement
    )
    assert len(colliding_pairs.intersection(similar_pairs)) / n_pairs == pytest.approx(
        forest.recall_with(forest.n_trees, 12), abs=0.015
    )
    assert (
        ChosenPathForest(0.5, 0.999).n_trees
        > ChosenPathForest(0.8, 0.999).n_trees
        > forest.n_trees
        > ChosenPathForest(1, 0.999).n_trees
    )


def test_connected_components_handles_path_and_star_graphs(table):
    path = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (7, 7),
        (3, 4),
        (4, 3),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table("a long, b long", *edges))
    assert collect_row_counts(components_df) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_matches_reference_sql(spark, typical_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, typical_dir),
        typical_dir,
        queries.get_query_sql("near_duplicates"),
    )
