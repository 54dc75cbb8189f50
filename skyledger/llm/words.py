"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    offsets_to_run_ids,
    concat_ranges,
)

SPACE = 0x20
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def exact(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing them. Null texts have no words."""
        data, text_starts = to_utf8_buffer(texts)
        return cls._split(data, data, text_starts)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and split them on whitespace and punctuation."""
        data, text_starts = to_utf8_buffer(pc.utf8_lower(texts))
        return cls._split(data, replace_punctuation(data), text_starts)

    @classmethod
    def _split(
        cls, data: np.ndarray, normalized: np.ndarray, text_starts: np.ndarray
    ) -> "Words":
        is_word_byte = (normalized != SPACE) & (
            (normalized < 0x09) | (normalized > 0x0D)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        hashes = _hash_words(normalized, starts, ends - starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_run_ids(self.bounds)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every n-gram of ``size`` words within a single text."""
        start_idx = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - size + 1, 0)
        )
        return start_idx, self.span_hashes(start_idx, size)

    def span_hashes(
        self,
        start_idx: np.ndarray,
        size: int | np.ndarray,
        base: int = ROLLING_HASH_BASE,
    ) -> np.ndarray:
        """Return the rolling hash of ``size`` words from each ``start_idx``. Each odd base gives a different hash."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[start_idx + size] - prefix_sums[start_idx])
            * self._powers(pow(base, -1, 1 << 64))[start_idx]
        )

    def characters(
        self, start_idx: np.ndarray, stop_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word span ``[start_idx, stop_idx)`` within its text."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in (
                self.text_starts[self.text_of[start_idx]],
                self.starts[start_idx],
                self.ends[stop_idx - 1],
            )
        )
        return start - text_start, end - text_start

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with a space after each text, and text offsets that include the spaces."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return np.frombuffer(b" ".join([*encoded, b""]), np.uint8), counts_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def replace_punctuation(data: np.ndarray) -> np.ndarray:
    """Replace the UTF-8 bytes of ASCII punctuation, U+0080 to U+00BF and U+2000 to U+203F with spaces."""
    normalized = np.frombuffer(
        bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    latin1_idx = np.flatnonzero(data == 0xC2)
    general_punct_idx = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    normalized[
        np.concatenate(
            [
                latin1_idx,
                latin1_idx + 1,
                general_punct_idx,
                general_punct_idx + 1,
                general_punct_idx + 2,
            ]
        )
    ] = SPACE
    return normalized


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the integer starting at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
    uint64_view = sliding_integer_view(data, "<u8")
    hashes = splitmix64(
        lengths.view(np.uint64) * ROLLING_HASH_BASE
        ^ uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
