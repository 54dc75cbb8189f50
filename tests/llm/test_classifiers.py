"""Tests for the quality and language classifiers: held-out accuracy, label leakage and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.language import fit_language_model, with_language
from skyledger.llm.quality import fit_quality_model, with_quality
from skyledger.llm.sampling import held_out, sample_training_data
from skyledger.sources.folder import Folder
from tests.comparison import collect_row_counts, collect_rows, collect_values
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="module")
def tables(spark, typical_dir):
    return Folder(spark, typical_dir)


def test_training_sample_is_bounded_balanced_and_deterministic(spark, corpus):
    docs = corpus(*((i % 400, generate_text(i, 30)) for i in range(500)))
    labels = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 5, 'rare', if(id < 9, NULL, 'common')) AS label"
    )
    sample = sample_training_data(docs, labels, max_rows=40, max_chars=50)
    assert sorted(sample["label"].value_counts().field("counts").to_pylist()) == [5, 20]
    assert {len(text) for text in sample["text"].to_pylist()} == {50}
    assert (
        sample_training_data(docs.repartition(3), labels.repartition(5), 40, 50)
        == sample
    )


def test_quality_model_is_accurate_and_calibrated_on_held_out_fold(
    spark, typical_dir, tables
):
    scored_df = (
        queries.quality_scores(spark, typical_dir)
        .where("held_out")
        .join(tables.read("labels"), "doc_id")
    )
    quality, predicted, score = np.array(
        collect_rows(scored_df, "quality", "predicted", "score")
    ).T
    assert (
        predicted[quality == 1].mean() >= 0.95
        and predicted[quality == 0].mean() <= 0.15
    )
    assert np.square(score - quality).mean() <= 0.04


def test_language_model_is_accurate_and_calibrated_on_held_out_fold(
    spark, typical_dir, tables
):
    predictions_df = (
        queries.language_predictions(spark, typical_dir)
        .where("held_out")
        .join(tables.read("documents"), "doc_id")
    )
    accuracy, mean_score, any_rejected = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "any(rejected)"
    ).first()
    assert (
        accuracy >= 0.99
        and mean_score == pytest.approx(accuracy, abs=0.01)
        and not any_rejected
    )


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.language_predictions]
)
def test_held_out_labels_do_not_affect_predictions(
    spark, typical_dir, tables, folder, query
):
    docs = tables.read("documents")
    labels = tables.read("labels")
    altered_tables = {
        "documents": docs.withColumn(
            "lang", F.when(held_out(), "xx").otherwise(docs.lang)
        ).drop("source"),
        "labels": labels.withColumn(
            "quality", F.when(held_out(), 1 - labels.quality).otherwise(labels.quality)
        ),
    }
    folder("altered").write_all(altered_tables)
    assert collect_row_counts(
        query(spark, folder("altered").root)
    ) == collect_row_counts(query(spark, typical_dir))


def test_quality_model_handles_edge_cases_and_scores_full_text(corpus, table):
    def sample_text(seed, n_words=300):
        return " ".join(
            random.Random(seed).choices(generate_text(0, 500).split(), k=n_words)
        )

    good_text = sample_text(0)
    junk_text = sample_text(0).upper().replace(" ", "!! ")
    examples = [
        (seed, sample_text(seed) if seed % 2 else sample_text(seed).upper())
        for seed in range(100, 160)
    ]
    labels = [(seed, seed % 2) for seed, _ in examples] + [
        (-5, 1),
        (1, 0),
        (3, None),
        (None, 1),
        (7, 5),
        (101, 1),
    ]
    model = fit_quality_model(
        corpus(*examples, *EDGE_CASE_ROWS), table("doc_id long, quality int", *labels)
    )

    docs = corpus(
        *EDGE_CASE_ROWS,
        (20, good_text),
        (21, junk_text),
        (22, good_text + junk_text * 30),
        (23, sample_text(1, 120_000)),
    )
    scored_df = with_quality(docs, model)
    assert collect_row_counts(scored_df.drop("score")) == collect_row_counts(
        docs.drop("score")
    )
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-5] == scores[1] == 0 and scores[7] == scores[2**63 - 1]
    assert min(scores[20], scores[23]) > 0.9 > 0.5 > max(scores[21], scores[22])
    assert collect_rows(with_quality(corpus(), model)) == []


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(3, 1), (7, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    corpus, table, labels, share
):
    model = fit_quality_model(
        corpus(*EDGE_CASE_ROWS), table("doc_id long, quality int", *labels)
    )
    assert collect_values(with_quality(corpus((1, "any text")), model), "score") == [
        pytest.approx(share)
    ]


def test_language_model_handles_edge_cases_full_text_and_unknown_script(corpus):
    def generate_second_language_text(seed, n_words):
        return generate_text(seed, n_words, letters="hjqvwxz", vowels="äöüy")

    examples = [
        (
            seed,
            (
                generate_second_language_text(seed, 80)
                if seed % 2
                else generate_text(seed, 80)
            ),
        )
        for seed in range(100, 160)
    ]
    lang_col = F.expr(
        "if(doc_id < 100, if(doc_id < 3, 'aa', NULL), if(doc_id % 2 = 0, 'aa', 'bb'))"
    )
    model = fit_language_model(
        corpus(*examples, *EDGE_CASE_ROWS).withColumn("lang", lang_col)
    )

    unknown_script_text = generate_text(1, 50, letters="бвгдж", vowels="аои")
    docs = corpus(
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(1, 400)} {generate_second_language_text(1, 4000)}"),
        (21, unknown_script_text),
        (22, "12 + 3 = 15 🙂"),
    )
    predictions_df = with_language(docs, model)
    assert collect_row_counts(
        predictions_df.drop("lang_pred", "score", "rejected")
    ) == collect_row_counts(docs.drop("score", "rejected"))
    predictions = {
        row.doc_id: (row.lang_pred, row.score, row.rejected)
        for row in predictions_df.collect()
    }
    assert {predictions[doc_id] for doc_id in (-5, 1, 2, 22)} == {("und", 0, True)}
    assert (predictions[5], predictions[20]) == (
        ("aa", pytest.approx(1, 0.01), False),
        ("bb", pytest.approx(1, 0.01), False),
    )
    assert predictions[21][0] in ("aa", "bb") and predictions[21][2]
    assert collect_rows(with_language(corpus(), model)) == []


def test_language_model_without_labels_rejects_only_texts_without_letters(corpus):
    docs = corpus((1, "words"), (2, "123")).withColumn("lang", F.lit(None))
    predictions_df = with_language(docs, fit_language_model(docs))
    assert collect_rows(predictions_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
