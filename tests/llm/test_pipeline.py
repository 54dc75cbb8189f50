"""Tests that each corpus pipeline stage applies its changes and passes its output to the next stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run, stage_counts
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import LONG_TEXT, replace_random_words, generate_text

PASSAGE = generate_text(900, 60)
ITEM = generate_text(901, 30)
CLEAN_ROWS = [(seed, generate_text(seed, 150)) for seed in range(100, 130)] + [
    (130, LONG_TEXT),
    (131, f"{PASSAGE} {generate_text(1, 99)}"),
]
# The documents that each of the filtering stages must drop.
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (1, None),
        (2, ""),
        (3, "404 ... 500"),
        (4, generate_text(4, 50, letters="бвгдж", vowels="аои")),
    ],
    "near_dedup": [
        (200, CLEAN_ROWS[0][1]),
        (201, replace_random_words(CLEAN_ROWS[1][1], 1, 2)),
        CLEAN_ROWS[2],
        (None, generate_text(5, 50)),
    ],
    "substring_dedup": [(202, PASSAGE)],
    "decontamination": [
        (203, f"{generate_text(6, 70)} {replace_random_words(ITEM, 1, 3)}")
    ],
}
SHORTENED_ROW = (204, f"{generate_text(7, 70)}\n{PASSAGE}")


@pytest.fixture
def run_on(spark, corpus, table, folder):
    def run_pipeline(*rows):
        metadata_cols = {
            "lang": F.expr("if(doc_id < 120 AND doc_id != 4, 'aa', NULL)"),
            "n_chars": F.length("text"),
        }
        docs = corpus(*rows).withColumns(metadata_cols)
        folder("tables").write_all(
            {
                "documents": docs,
                "benchmark": table("item_id long, text string", (1, ITEM)),
            }
        )
        return docs, run(spark, folder("tables").root, folder("work").root)

    return run_pipeline


def test_each_stage_drops_only_expected_rows(run_on, folder):
    remaining_rows = [
        *CLEAN_ROWS,
        SHORTENED_ROW,
        *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
    ]
    docs, packed_df = run_on(*remaining_rows)
    assert [name for name, _ in STAGES] == [*DROPPED_ROWS_BY_STAGE, "packing"]
    for name, dropped_rows in DROPPED_ROWS_BY_STAGE.items():
        for row in dropped_rows:
            remaining_rows.remove(row)
        stage_df = folder("work").read(name)
        assert stage_df.dtypes == docs.dtypes
        assert sorted(collect_values(stage_df, "doc_id"), key=str) == sorted(
            (doc_id for doc_id, _ in remaining_rows), key=str
        )

    expected_texts = dict(CLEAN_ROWS) | {204: f"{generate_text(7, 70)}\n"}
    assert set(collect_rows(stage_df, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert set(collect_rows(stage_df, "row", "score", "rejected")) == {
        ("own row", "own score", "own rejected")
    }
    assert set(collect_values(packed_df, "doc_id")) == set(expected_texts)


def test_empty_input_returns_no_rows(run_on):
    assert collect_rows(run_on()[1]) == []


def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, corpus, folder, monkeypatch
):
    executed = []
    paths = (folder("tables").root, folder("work").root)

    def run_stages(*conditions):
        def make_filter_stage(condition):
            return lambda spark, docs, sf_dir: executed.append(condition) or docs.where(
                condition
            )

        executed.clear()
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip(("first", "second"), map(make_filter_stage, conditions))),
        )
        assert collect_values(run(spark, *paths, resume=True), "doc_id") == [3]
        return executed

    docs = corpus((1, "a"), (2, "b"), (3, "c"))
    folder("tables").write("documents", docs)
    with pytest.raises(Exception, match="stopped"):
        run_stages("doc_id > 1", "doc_id > CAST(raise_error('stopped') AS LONG)")
    assert run_stages("doc_id > 1", "doc_id > 2") == ["doc_id > 2"]
    assert run_stages("doc_id > 1", "doc_id > 2") == []
    assert collect_rows(stage_counts(spark, *paths)) == [
        ("first", 3, 2),
        ("second", 2, 1),
    ]
    folder("work").write("first", docs)
    assert run_stages("doc_id > 1", "doc_id > 2") == ["doc_id > 2"]
    folder("tables").write("documents", docs)
    assert run_stages("doc_id > 1", "doc_id > 2") == ["doc_id > 1", "doc_id > 2"]


@pytest.mark.parametrize(("name", "stage"), STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(
    spark, corpus, typical_dir, name, stage
):
    docs = corpus((1, None), (2, ""), (3, "twice"), (3, "twice"), (None, None))
    expected = [1, 2, 3] if name == "near_dedup" else [1, 2, 3, 3]
    assert sorted(collect_values(stage(spark, docs, typical_dir), "doc_id")) == expected
