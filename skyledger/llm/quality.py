"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from skyledger.llm.batches import make_text_udf
from skyledger.llm.sampling import sample_training_data

# Compress in chunks of about this size. Otherwise a long text's own history would outweigh the dictionary.
CHUNK_BYTES = 1024
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 5
# Text length at which the compression evidence gets half weight. Shorter texts shrink towards the class prior.
HALF_EVIDENCE_BYTES = 100
_MIN_CHUNKS_TO_TRAIN = 12
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Dictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def of(cls, texts: np.ndarray, is_good: np.ndarray) -> "Dictionaries":
        return cls(
            _train_dictionary(texts[is_good]), _train_dictionary(texts[~is_good])
        )

    def gaps(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary relative to the bad one, normalized by text length."""
        bytes_saved = _compressed_sizes(texts, self.bad) - _compressed_sizes(
            texts, self.good
        )
        return bytes_saved / np.maximum(_byte_lengths(texts), 1)


@dataclass(frozen=True)
class QualityModel:
    """Two Zstandard dictionaries and a logistic calibration that maps their compression gap to a probability."""

    dictionaries: Dictionaries
    prior_log_odds: float
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        encoded = _encode_texts(texts)
        evidence = _length_confidence(encoded) * (
            self.slope * self.dictionaries.gaps(encoded) + self.intercept
        )
        return pa.array(
            np.where(
                _byte_lengths(encoded) > 0,
                _sigmoid(self.prior_log_odds + evidence),
                0.0,
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 4000, max_chars: int = 6000
) -> QualityModel:
    """Fit a quality model from ``labels``, which give a ``quality`` of 1 (good) or 0 (bad) per ``doc_id``.

    Uses at most ``max_rows`` texts of up to ``max_chars`` characters, with an equal quota per class. The
    calibration is fitted on out-of-fold compression gaps, with duplicate texts in the same fold, and is
    shifted to the class prior of the full label set. Other label values are ignored. Without examples of
    both classes, every text scores the prior.
    """
    valid_labels = labels.where(labels["quality"].isin(0, 1)).selectExpr(
        "doc_id", "CAST(quality AS INT) AS label"
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sample = sample_training_data(docs, valid_labels, max_rows, max_chars)
    texts = np.array(_encode_texts(sample["text"]), object)
    is_good = np.array(sample["label"].to_pylist(), bool)

    folds = np.array(
        [xxhash.xxh64_intdigest(text) % CALIBRATION_FOLDS for text in texts]
    )
    gaps = np.zeros(len(texts))
    for fold in np.unique(folds):
        in_fold = folds == fold
        gaps[in_fold] = Dictionaries.of(texts[~in_fold], is_good[~in_fold]).gaps(
            texts[in_fold]
        )
    prior_log_odds = math.log(
        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    )
    return QualityModel(
        Dictionaries.of(texts, is_good),
        prior_log_odds,
        *_fit_logistic_regression(gaps, _length_confidence(texts), is_good)
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is good quality. Requires no shuffle.

    Null and empty texts score 0, and identical texts get the same score. All rows and other columns are
    preserved, and empty input gives an empty result.
    """
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model.scores, "double")("text")
    )


def _encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _byte_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.array([len(text) for text in texts], np.int64)


def _length_confidence(texts: Sequence[bytes]) -> np.ndarray:
    lengths = _byte_lengths(texts)
    return lengths / (lengths + HALF_EVIDENCE_BYTES)


def _split_into_chunks(text: bytes) -> list[bytes]:
    chunk_size = math.ceil(len(text) / max(round(len(text) / CHUNK_BYTES), 1)) or 1
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated texts if there is too little training data."""
    if _byte_lengths(texts).sum() < _MIN_CHUNKS_TO_TRAIN * CHUNK_BYTES:
        return b"\n".join(texts)
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, chunks, k=256, d=8, split_point=1, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ],
        np.int64,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    gaps: np.ndarray, confidence: np.ndarray, is_good: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with balanced class weights and return its slope and intercept."""
    if is_good.all() or not is_good.any() or not np.ptp(gaps):
        return 0.0, 0.0
    targets = (is_good * len(gaps) + 1) / (len(gaps) + 2)
    weights = 0.5 / np.where(is_good, is_good.mean(), 1 - is_good.mean())
    features = np.column_stack(
        [confidence * (gaps - gaps.mean()) / gaps.std(), confidence]
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - targets))
            + _L2_PENALTY * coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    slope = coefficients[0] / gaps.std()
    return float(slope), float(coefficients[1] - slope * gaps.mean())
