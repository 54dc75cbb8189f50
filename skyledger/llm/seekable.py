"""Reader and writer for a single token file in the Zstandard seekable format.

    frame per document | skippable frame: id width, document ids | skippable frame: seek table

The seek table stores each frame's compressed size, uncompressed size and checksum, and ends with a footer
holding its entry count. Running ``zstd -d`` on the file yields the raw stream of little-endian token ids.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and the descriptor flag of the format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptTokenFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends documents to an open file. Call :meth:`finish` to write the index and seek table."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int):
        self._file = file
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_tokens = 0
        self.n_bytes = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        id_deltas = np.diff(np.asarray(self.doc_ids, "<i8"), prepend=0)
        index = zstandard.ZstdCompressor(write_checksum=True).compress(
            bytes([self._id_bytes]) + id_deltas.tobytes()
        )
        self._add_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self.n_bytes += self._file.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self.n_bytes += self._file.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads the seek table and document index from an open file, then reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        n_frames, _, magic = _FOOTER.unpack(self._bytes(footer_offset, _FOOTER.size))
        if magic != _FOOTER_MAGIC or not n_frames:
            raise CorruptTokenFileError("The file does not end with a seek table.")
        table_offset = footer_offset - n_frames * _SEEK_TABLE_ENTRY.size
        table = np.frombuffer(
            self._bytes(table_offset, n_frames * _SEEK_TABLE_ENTRY.size), "<u4"
        ).reshape(n_frames, 3)
        self._sizes, uncompressed_sizes, self._checksums = table.T.astype(np.int64)
        self._offsets = np.cumsum(self._sizes) - self._sizes
        if self._sizes.sum() + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptTokenFileError(
                "The seek table does not add up to the file's size."
            )
        index = _decompress_frame(
            self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :],
            zstandard.ZstdDecompressor(),
        )
        self._id_bytes = index[0]
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.cumsum(np.frombuffer(index[1:], "<i8"))
        self.n_tokens = uncompressed_sizes[:-1] // self._id_bytes

    def ids(self, frame_idx: int) -> np.ndarray:
        """Return the token ids in a frame, validating its checksum and size against the seek table."""
        data = _decompress_frame(self._frame(frame_idx), self._decompressor)
        if (
            _checksum(data) != self._checksums[frame_idx]
            or len(data) != self.n_tokens[frame_idx] * self._id_bytes
        ):
            raise CorruptTokenFileError(
                f"Document {self.doc_ids[frame_idx]} does not match its checksum."
            )
        return np.frombuffer(data, f"<u{self._id_bytes}")

    def _frame(self, frame_idx: int) -> bytes:
        return self._bytes(int(self._offsets[frame_idx]), int(self._sizes[frame_idx]))

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("The file is shorter than its seek table.")
        self._file.seek(offset)
        return self._file.read(size)


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    try:
        return decompressor.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptTokenFileError(
            f"A frame cannot be decompressed: {error}"
        ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
