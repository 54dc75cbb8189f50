"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

Tasks write files under unique names that sort in ``doc_id`` order, and Spark commits the manifest last.
Files from failed or duplicate task attempts are not in the manifest and are never read. The folder can
be on any file system accessible to both Spark and PyArrow.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import counts_to_offsets, concat_ranges
from skyledger.llm.batches import (
    Columns,
    records_to_binary,
    select_valid_docs,
    map_batches,
    map_partitions,
    slice_by_size,
    slice_texts,
)
from skyledger.llm.seekable import FrameReader, FrameWriter
from skyledger.llm.tokenizing import (
    ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
)
from skyledger.session import get_shuffle_partitions
from skyledger.sources.folder import Folder

MANIFEST = "manifest"
FILE_BYTES = 256 << 20
MAX_FILES_FOR_LOOKUP = 4_000_000
_TOKENS_PER_BATCH = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, n_docs long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write one frame per document in ``doc_id`` order.

    Returns the manifest, with one row per file. Files roll over once they reach ``file_bytes``.
    Null or empty text is encoded as just ``end_id``, and long texts are never split across frames.
    Rows with duplicate ids are all written, sorted by text. Rows with a null id are dropped, other
    columns are ignored, and empty input yields an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    folder_uri = target.address()
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = encoder_for(vocabulary.value)
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) <= 0xFFFF else 4
        documents = _encode_documents(batches, encoder, end_id)
        for file_idx, first_doc in enumerate(documents):
            file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_idx:05d}-{uuid.uuid4().hex[:12]}.zst"
            with _open_output_stream(folder_uri, file_name) as file:
                entry = _write_token_file(
                    FrameWriter(file, id_bytes, level),
                    chain([first_doc], documents),
                    file_bytes,
                )
            yield {"file": [file_name]} | entry

    sorted_df = (
        select_valid_docs(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return target.write(
        MANIFEST, map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA)
    )


def read_token_files(
    spark: SparkSession, folder: str, lookup_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose ``doc_id`` is in ``lookup_df``, verifying each checksum.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Lookups open only files whose id range covers a requested id
    and read only the matching frames. Null, duplicate or unknown ids add no rows.
    """
    source = Folder(spark, folder)
    folder_uri = source.address()
    file_window = Window.orderBy("file")
    manifest = source.read(MANIFEST).withColumns(
        {
            "start": F.sum("n_tokens").over(file_window) - F.col("n_tokens"),
            "number": F.row_number().over(file_window) - 1,
        }
    )
    if lookup_df is not None:
        manifest = manifest.join(_group_ids_by_file(manifest, lookup_df), "number")

    def read_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        file_system, root = _resolve_file_system(folder_uri)
        for entry in batch.to_pylist():
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(
                    FrameReader(file), entry["start"], entry.get("wanted")
                )

    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark)),
        read_files,
        _DOCUMENT_SCHEMA,
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            rows = batch[chunk]
            token_ids, offsets = encoder.encode(rows["text"], end_id)
            yield from zip(
                rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )


def _write_token_file(
    writer: FrameWriter, documents: Iterator[tuple[int, np.ndarray]], file_bytes: int
) -> Columns:
    """Write documents until ``file_bytes`` or the end of input, finalize the file, and return its manifest entry."""
    for doc_id, token_ids in documents:
        writer.add(doc_id, token_ids)
        if writer.n_bytes >= file_bytes:
            break
    writer.finish()
    return {
        "first_id": [writer.doc_ids[0]],
        "last_id": [writer.doc_ids[-1]],
        "n_docs": [len(writer.doc_ids)],
        "n_tokens": [writer.n_tokens],
        "n_bytes": [writer.n_bytes],
    }


def _read_document_batches(
    reader: FrameReader, base_offset: int, lookup_ids: list[int] | None
) -> Iterator[Columns]:
    token_offsets = base_offset + counts_to_offsets(reader.n_tokens)
    selected_frames = (
        np.arange(len(reader.doc_ids))
        if lookup_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, lookup_ids))
    )
    for chunk in slice_by_size(reader.n_tokens[selected_frames], _TOKENS_PER_BATCH):
        frames = selected_frames[chunk]
        token_ids = np.concatenate(
            [reader.ids(frame_idx) for frame_idx in frames], dtype=ID_DTYPE
        )
        yield {
            "doc_id": reader.doc_ids[frames],
            "start": token_offsets[frames],
            "n_tokens": reader.n_tokens[frames],
            "ids": records_to_binary(
                token_ids, counts_to_offsets(reader.n_tokens[frames])
            ),
        }


def _group_ids_by_file(manifest: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Group the requested ids by the ``number`` of each file whose id range contains them."""
    id_ranges = (
        manifest.orderBy("number")
        .select("first_id", "last_id")
        .limit(MAX_FILES_FOR_LOOKUP + 1)
        .toArrow()
    )
    if len(id_ranges) > MAX_FILES_FOR_LOOKUP:
        raise ValueError(
            f"Lookups need at most {MAX_FILES_FOR_LOOKUP} files; write larger ones, or read them all."
        )
    broadcast_ranges = manifest.sparkSession.sparkContext.broadcast(
        (id_ranges["first_id"].to_numpy(), id_ranges["last_id"].to_numpy())
    )

    def find_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        first_ids, last_ids = broadcast_ranges.value
        doc_ids = batch["doc_id"].to_numpy()
        first_file_idx = np.searchsorted(last_ids, doc_ids)
        file_counts = np.maximum(
            np.searchsorted(first_ids, doc_ids, "right") - first_file_idx, 0
        )
        yield {
            "number": concat_ranges(first_file_idx, file_counts),
            "doc_id": np.repeat(doc_ids, file_counts),
        }

    matched_df = map_batches(
        lookup_df.select(F.col("doc_id").cast("long")).dropna(),
        find_files,
        "number long, doc_id long",
    )
    return matched_df.groupBy("number").agg(F.collect_set("doc_id").alias("wanted"))


def _open_output_stream(folder_uri: str, file_name: str) -> pa.NativeFile:
    file_system, root = _resolve_file_system(folder_uri)
    file_system.create_dir(root)
    return file_system.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
