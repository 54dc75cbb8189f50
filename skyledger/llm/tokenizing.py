"""Tokenize full texts using a ``tokenizers`` vocabulary file, with a per-word cache of token ids."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.arrays import counts_to_offsets, splitmix64, concat_ranges
from skyledger.llm.batches import binary_to_records
from skyledger.llm.words import LOW_BYTE_MASKS, sliding_integer_view

ID_DTYPE = np.dtype("<u4")
CACHE_SLOTS = 1 << 21
CACHE_MAX_IDS = 1 << 23

_KEY_BYTES = 23
_PIECES_PER_CALL = 4096
_PROBE_TEXT = "It's of the  best,\n\n  in a way.\nSo: 12 345 \u00a0 été... (a) \t <b> e.g. ΟΔΟΣ 東京 \u0301x "

# Byte class flags for finding split points: space or newline, non-whitespace, letter and punctuation.
# Every non-ASCII Unicode space starts with the byte C2, E1, E2 or E3.
_GAP, _INK, _LETTER, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n")
    | _INK * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    | _LETTER * bytes([byte]).isalpha()
    | _MARK * (byte in b'.,;:!?"()#$%&*')
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors, so it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> "Encoder":
    """Return a single encoder per Python worker, so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


class Encoder:
    """Caching tokenizer wrapper that adds no special tokens and treats any in the input as plain text.

    Common tokenizers never merge across the space before a word, or from a letter into punctuation.
    Texts are split into pieces at those boundaries, and only pieces missing from a fixed-size cache are
    tokenized. The cache is keyed by a piece's raw bytes, so hits are exact. If splitting changes the
    token ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self, vocabulary: str, slots: int = CACHE_SLOTS, max_ids: int = CACHE_MAX_IDS
    ):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        # Each slot holds a piece's key in three uint64s, then its pool offset and token count packed into a fourth.
        self._table = np.zeros((slots, 4), np.uint64)
        self._pool = np.empty(max_ids, ID_DTYPE)
        self._pooled = 0
        self._cuts_at_words = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]), 0)
        self._cuts_at_words = np.array_equal(
            probe_ids[:-1], self._tokenized([_PROBE_TEXT.encode()])[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of each text."""
        data, text_offsets = binary_to_records(texts.fill_null(""), np.uint8)
        split_points = self._cuts(data, text_offsets)
        ids, id_offsets = self._piece_ids(data, split_points[:-1], split_points[1:])
        offsets = id_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_at_words and len(data):
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            is_boundary[:-2] |= (
                (byte_classes[:-1] & _GAP > 0)
                & (byte_classes[1:] & _INK > 0)
                & ~is_boundary[1:-1]
            )
            is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
                byte_classes[1:] & _MARK > 0
            )
        return np.flatnonzero(is_boundary)

    def _piece_ids(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = _build_cache_keys(data, starts, stops - starts)
        slots = (
            splitmix64(keys[0] + splitmix64(keys[1] + 3 * keys[2])) % len(self._table)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(
            (entries[0] != keys[0]) | (entries[1] != keys[1]) | (entries[2] != keys[2])
        )
        pool_offsets = (entries[3] >> 32).view(np.int64)
        counts = (entries[3] & 0xFFFFFFFF).view(np.int64)

        raw_bytes, piece_to_idx = data.tobytes(), {}
        pieces = (
            raw_bytes[start:stop]
            for start, stop in zip(starts[misses].tolist(), stops[misses].tolist())
        )
        piece_indices = np.array(
            [piece_to_idx.setdefault(piece, len(piece_to_idx)) for piece in pieces],
            np.int64,
        )
        new_ids, new_offsets = self._tokenized(list(piece_to_idx))
        pool_offsets[misses], counts[misses] = (
            self._pooled + new_offsets[piece_indices],
            np.diff(new_offsets)[piece_indices],
        )

        if self._pooled + len(new_ids) <= len(self._pool):
            pool = self._pool
            pool[self._pooled : self._pooled + len(new_ids)] = new_ids
            self._pooled += len(new_ids)
            cacheable = misses[stops[misses] - starts[misses] <= _KEY_BYTES]
            packed_spans = (pool_offsets[cacheable] << 32 | counts[cacheable]).view(
                np.uint64
            )
            self._table[slots[cacheable]] = np.column_stack(
                [*(key[cacheable] for key in keys), packed_spans]
            )
        else:
            pool = np.concatenate([self._pool[: self._pooled], new_ids])
            self._table[:], self._pooled = 0, 0
        return pool.take(concat_ranges(pool_offsets, counts)), counts_to_offsets(counts)

    def _tokenized(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = [
                piece.decode() for piece in pieces[start : start + _PIECES_PER_CALL]
            ]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), ID_DTYPE), counts_to_offsets(
            list(map(len, ids))
        )


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack each piece's first 23 bytes and its length into three uint64s. Longer pieces are never cached."""
    uint64_view = sliding_integer_view(
        np.concatenate([data, np.zeros(16, np.uint8)]), "<u8"
    )
    key_lengths = np.minimum(lengths, _KEY_BYTES)
    keys = [
        uint64_view[starts + offset]
        & LOW_BYTE_MASKS.take(key_lengths - offset, mode="clip")
        for offset in (0, 8, 16)
    ]
    keys[2] |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << 56
    return keys
