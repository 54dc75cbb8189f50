"""Tests for tokenization and round trips through seekable token files."""

import io
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, normalizers

from skyledger.llm.__main__ import main
from skyledger.llm.seekable import CorruptTokenFileError, FrameReader, FrameWriter
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from skyledger.sources.folder import Folder
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import ROWS_WITH_ID, EDGE_CASE_ROWS, generate_text
from tests.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE, reference_token_ids


def expected_rows(rows, end_id):
    doc_ids, texts = zip(*sorted(rows, key=lambda row: (row[0], row[1] or "")))
    tokens = reference_token_ids(WORD_BPE_FILE, texts, end_id)
    return [
        *zip(
            doc_ids,
            accumulate(map(len, tokens), initial=0),
            map(len, tokens),
            (ids.tobytes() for ids in tokens),
        )
    ]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
@pytest.mark.parametrize("memory", [{}, {"slots": 16, "max_ids": 200}])
def test_cached_word_encoding_matches_full_text_encoding(name, memory):
    fragments = [
        *"  \n\t\raBé's.!1Σ\x00\x1c\x85  \u3000\u0301",
        "<|endoftext|>",
        "a" * 22,
    ]
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), **memory
    )
    rng = random.Random(3)
    for _ in range(100):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20)),
        ]
        ids, offsets = encoder.encode(pa.array(texts), 9)
        assert all(
            map(
                np.array_equal,
                np.split(ids, offsets[1:-1]),
                reference_token_ids(name, texts, 9),
            )
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["two words"]), 0)
    assert ids.tolist() == [*tokenizer.encode("two words").ids, 0]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, corpus, tmp_path, end_id):
    generated_rows = [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(160, 100, -1)
    ]
    manifest = write_token_files(
        corpus(*generated_rows, *EDGE_CASE_ROWS),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE_FILE),
        end_id,
        file_bytes=900,
    )
    expected = expected_rows(generated_rows + ROWS_WITH_ID, end_id)
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
        == expected
    )

    files = sorted(collect_values(manifest, "file"))
    concatenated = io.BytesIO(
        b"".join((tmp_path / name).read_bytes() for name in files)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(files) > 10
    assert np.frombuffer(decompressed, "<u2" if end_id == 2 else "<u4").astype(
        "<u4"
    ).tobytes() == b"".join(row[-1] for row in expected)


def test_doc_id_order_is_preserved_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(200, numPartitions=3).selectExpr(
        "id * 37 % 200 - 50 AS doc_id", "repeat('go ', id) AS text"
    )
    assert (
        write_token_files(
            docs_df, str(tmp_path), resolve_tokenizer_path(WORD_BPE_FILE), 2
        ).count()
        == 8
    )
    assert collect_rows(
        read_token_files(session, str(tmp_path)).orderBy("start")
    ) == expected_rows(collect_rows(docs_df), 2)


def test_read_skips_files_without_requested_documents(spark, corpus, table, tmp_path):
    rows = [(i // 2 * 10, generate_text(i, 5)) for i in range(12)]
    manifest = write_token_files(
        corpus(*rows),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE_FILE),
        2,
        file_bytes=1,
    )
    for name in collect_values(manifest.where("first_id != 30"), "file"):
        (tmp_path / name).write_bytes(b"damage made up for the test")
    requested_df = read_token_files(
        spark, str(tmp_path), table("doc_id int", 30, 30, 35, -1, 99, None)
    )
    assert collect_rows(requested_df.orderBy("start")) == [
        row for row in expected_rows(rows, 2) if row[0] == 30
    ]


def test_corrupt_frame_affects_only_its_own_document():
    buffer = io.BytesIO()
    rng = np.random.default_rng(1)
    documents = rng.integers(1 << 16, size=(3, 500))
    writer = FrameWriter(buffer, id_bytes=2, level=3)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, ids)
    writer.finish()
    # Simulate corruption with a bit flip, then with a truncated file.
    content = bytearray(buffer.getvalue())
    content[1500] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert np.array_equal([reader.ids(0), reader.ids(2)], documents[::2])
    with pytest.raises(CorruptTokenFileError, match="Document 1"):
        reader.ids(1)
    with pytest.raises(CorruptTokenFileError):
        FrameReader(io.BytesIO(content[:-3]))


def test_empty_table_round_trips(spark, corpus, table, tmp_path):
    assert write_token_files(
        corpus(), str(tmp_path), resolve_tokenizer_path(WORD_BPE_FILE), 2
    ).isEmpty()
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    assert (
        collect_rows(read_token_files(spark, str(tmp_path), table("doc_id long", 1)))
        == []
    )


def test_seekable_tokens_query_matches_reference_tokenization(
    spark, typical_dir, folder
):
    expected = expected_rows(
        collect_rows(Folder(spark, typical_dir).read("documents"), "doc_id", "text"), 2
    )
    digests = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    results = folder("results")
    main(["seekable_tokens", "--tables", typical_dir, "--to", results.root], spark)
    assert collect_rows(results.read("seekable_tokens").orderBy("doc_id")) == digests
    assert read_token_files(spark, f"{results.root}/seekable_tokens").count() == len(
        digests
    )
