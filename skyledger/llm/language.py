"""fastText-style language identification from averaged embeddings of hashed subwords (Joulin et al., 2016).

A text is represented by the mean embedding of its words' byte n-grams, and a linear softmax classifier
predicts the language. Both layers are trained jointly by stochastic gradient descent. Since both are linear,
they are then multiplied into one weight table, so scoring a text is a sum of lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import offsets_to_run_ids
from skyledger.llm.batches import make_text_udf, slice_texts
from skyledger.llm.sampling import sample_training_data
from skyledger.llm.words import (
    SPACE,
    sliding_integer_view,
    to_utf8_buffer,
    replace_punctuation,
)

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 18
EMBEDDING_DIM = 16
TRAINING_STEPS = 400
STEPS_PER_LANGUAGE = 60
TRAINING_BATCH_SIZE = 32
EMBEDDING_LEARNING_RATE = 40.0
OUTPUT_LEARNING_RATE = 0.3

# Maps each subword size in bytes to its odd hash multiplier.
_SUBWORD_HASHES = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_SNIPPET_CHARS = (12, 300)
_CALIBRATION_HOLDOUT_MODULUS = 5
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Weights per language and subword bucket, a mask of the buckets seen in training, and calibration parameters."""

    languages: tuple[str, ...]
    weights: np.ndarray
    seen: np.ndarray
    min_confidence: float
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each full text's logits, subword count and coverage (the fraction of subwords seen in training)."""
        sums = np.concatenate(
            [self._sums(texts[chunk]) for chunk in slice_texts(texts)]
        )
        counts = sums[:, -1]
        means = sums[:, :-1] / np.maximum(counts, 1)[:, None]
        return means[:, :-1], counts, means[:, -1]

    def chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Short texts have noisier mean logits, so they get a higher temperature."""
        return _softmax(
            logits
            * (self.sharpness * counts / np.maximum(counts + self.half_evidence, 1))[
                :, None
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE)
        scores = np.zeros(len(texts))
        is_uncertain = False
        if self.languages:
            logits, counts, coverage = self.evidence(texts)
            probs = self.chances(logits, counts)
            labels = np.where(
                has_letters, np.array(self.languages)[probs.argmax(axis=1)], labels
            )
            scores = np.where(has_letters, probs.max(axis=1), scores)
            is_uncertain = (scores < self.min_confidence) | (
                coverage < self.min_familiarity
            )
        columns = [
            pa.array(labels.tolist(), pa.string()),
            scores,
            ~has_letters | is_uncertain,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    def _sums(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.languages) + 2))
        for buckets, offsets in _hash_subwords(texts):
            non_empty = np.flatnonzero(np.diff(offsets))
            for column, table in enumerate([*self.weights, self.seen]):
                sums[non_empty, column] += np.add.reduceat(
                    table.take(buckets), offsets[non_empty]
                )
            sums[:, -1] += np.diff(offsets)
        return sums


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 8000,
    max_chars: int = 1500,
    min_confidence: float = 0.5,
    seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of up to ``max_rows`` excerpts of ``max_chars`` characters.

    A fifth of the sample is held out to fit the temperature and measure subword coverage for known
    languages. The model rejects a text if its top probability is below ``min_confidence``, or if its
    coverage is far below that of the holdout set, as happens with text in an unseen script.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_training_data(docs, labels, max_rows, max_chars)
    languages, targets = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    if not len(languages):
        return LanguageModel((), np.empty((0, 0)), np.empty(0), min_confidence)

    texts = np.array(sample["text"].to_pylist(), object)
    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(texts), bool)
    for target in range(len(languages)):
        is_holdout[
            np.flatnonzero(targets == target)[
                _CALIBRATION_HOLDOUT_MODULUS - 1 :: _CALIBRATION_HOLDOUT_MODULUS
            ]
        ] = True
    weights, seen = _train_sgd(
        texts[~is_holdout], targets[~is_holdout], len(languages), rng
    )
    model = LanguageModel(tuple(languages.tolist()), weights, seen, min_confidence)
    return (
        _calibrate_model(model, texts[is_holdout], targets[is_holdout], rng)
        if is_holdout.any()
        else model
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its probability ``score`` and ``rejected``, computed from the full text.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Ties are broken
    alphabetically. A model fitted on no data labels every text ``und`` and rejects only those without
    letters. All rows and other columns are preserved, and no shuffle is needed.
    """
    prediction = make_text_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)(
        "text"
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_language_rejects(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that :func:`with_language` would reject. Other rows are unchanged."""
    return docs.where(
        ~make_text_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)("text")[
            "rejected"
        ]
    )


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword size, yield the concatenated hash buckets of all texts and each text's offsets into them.

    Words are lowercased and padded with a space on each side. Digits and punctuation act as separators.
    """
    data, text_starts = to_utf8_buffer(pc.utf8_lower(texts))
    letters = np.concatenate([np.array([SPACE], np.uint8), replace_punctuation(data)])
    letters[letters < ord("A")] = SPACE
    is_letter = np.concatenate([letters != SPACE, np.zeros(3, bool)])
    four_grams = sliding_integer_view(letters, "<u4").copy()
    second_is_letter = is_letter[1:-2]
    third_is_letter = is_letter[2:-1]
    within_word = {
        2: is_letter[:-3] | second_is_letter,
        3: second_is_letter,
        4: second_is_letter & third_is_letter,
    }
    for size, multiplier in _SUBWORD_HASHES.items():
        starts = np.flatnonzero(within_word[size])
        hashes = (four_grams.take(starts) & (1 << 8 * size) - 1) * np.uint32(multiplier)
        yield (hashes >> 32 - BUCKET_BITS).astype(np.intp), np.searchsorted(
            starts, text_starts
        )


def _sample_snippets(texts: np.ndarray, rng: np.random.Generator) -> pa.Array:
    """Sample a substring of each text. Lengths are log-uniform, since short texts are the hardest to classify."""
    lengths = np.exp(rng.uniform(*np.log(_SNIPPET_CHARS), len(texts))).astype(int)
    starts = rng.integers(np.maximum([len(text) for text in texts] - lengths, 0) + 1)
    return pa.array(
        [
            text[start : start + length]
            for text, start, length in zip(texts, starts, lengths)
        ]
    )


def _train_sgd(
    texts: np.ndarray, targets: np.ndarray, n_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run mini-batch SGD on snippets with linear learning-rate decay; return the merged weights and seen buckets."""
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, n_languages)
    ).astype(np.float32)
    seen = np.zeros(len(embeddings), np.float32)
    for lr_scale in np.linspace(
        1, 0, max(TRAINING_STEPS, STEPS_PER_LANGUAGE * n_languages), endpoint=False
    ).tolist():
        batch = rng.integers(len(texts), size=TRAINING_BATCH_SIZE)
        buckets, frequencies = _build_subword_bags(_sample_snippets(texts[batch], rng))
        hidden = frequencies @ embeddings[buckets]
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(TRAINING_BATCH_SIZE), targets[batch]] -= 1
        embeddings[buckets] -= (
            lr_scale
            * EMBEDDING_LEARNING_RATE
            * frequencies.T
            @ (errors @ output_weights.T)
        )
        output_weights -= (
            lr_scale * OUTPUT_LEARNING_RATE / TRAINING_BATCH_SIZE * hidden.T @ errors
        )
        seen[buckets] = 1
    return np.ascontiguousarray((embeddings @ output_weights).T), seen


def _build_subword_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword buckets in the texts and a text-by-bucket matrix of relative frequencies."""
    buckets, rows = np.hstack(
        [
            (buckets, offsets_to_run_ids(offsets))
            for buckets, offsets in _hash_subwords(texts)
        ]
    )
    buckets, columns = np.unique(buckets, return_inverse=True)
    counts = np.bincount(
        rows * len(buckets) + columns, minlength=len(texts) * len(buckets)
    ).reshape(len(texts), -1)
    return buckets, (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _calibrate_model(
    model: LanguageModel,
    texts: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the temperature that maximizes holdout log-likelihood, and set the minimum subword coverage."""
    logits, counts, coverage = model.evidence(
        pa.concat_arrays([pa.array(texts), _sample_snippets(texts, rng)])
    )
    label_index = np.arange(len(counts)), np.tile(targets, 2)
    grid = product(np.geomspace(0.25, 32, 15).tolist(), (0, 10, 30, 100, 300, 1000))
    candidates = [
        replace(model, sharpness=sharpness, half_evidence=smoothing)
        for sharpness, smoothing in grid
    ]
    best_model = max(
        candidates,
        key=lambda candidate: np.log(
            candidate.chances(logits, counts)[label_index] + 1e-6
        ).sum(),
    )
    return replace(
        best_model, min_familiarity=float(np.quantile(coverage[: len(texts)], 0.05)) / 2
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
