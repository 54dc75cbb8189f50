"""Tests for sharding by extendible hashing, checked against recursive bucket splitting."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.sharding import (
    HASH_BITS,
    build_directory,
    key_hash,
    read_directory,
    read_shards,
    text_bytes,
    write_shards,
)
from skyledger.sources.folder import Folder, MissingDatasetError
from tests.comparison import collect_row_counts, collect_rows, collect_values
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def expected_shard_sizes(rows, max_bytes, shard_id=1):
    """Return the expected size in bytes of each shard, given (hash, n_bytes) rows."""
    total_bytes = sum(n_bytes for _, n_bytes in rows)
    if total_bytes <= max_bytes or len({hash_value for hash_value, _ in rows}) == 1:
        return {shard_id: total_bytes}
    split_bit = HASH_BITS - shard_id.bit_length()
    halves = [
        [row for row in rows if row[0] >> split_bit & 1 == bit_value]
        for bit_value in (0, 1)
    ]
    return expected_shard_sizes(
        halves[0], max_bytes, 2 * shard_id
    ) | expected_shard_sizes(halves[1], max_bytes, 2 * shard_id + 1)


@pytest.mark.parametrize("limit", [1, 900, 20_000, 10**9])
def test_splits_only_oversized_buckets(spark, corpus, limit):
    docs = corpus(
        *(
            (doc_id, generate_text(doc_id, doc_id % 7 * 10 + (doc_id % 50 == 0) * 400))
            for doc_id in range(300)
        )
    )
    expected = expected_shard_sizes(
        collect_rows(docs.select(key_hash("doc_id"), text_bytes())), limit
    )
    directory = build_directory(docs, limit)
    assert (
        dict(collect_rows(directory.table(spark), "shard_id", "shard_bytes"))
        == expected
    )
    shard_sizes_df = (
        docs.select(directory.shard_of(spark).alias("shard"), text_bytes().alias("n"))
        .groupBy("shard")
        .sum("n")
    )
    assert dict(collect_rows(shard_sizes_df)).items() <= expected.items()


def test_adding_rows_only_splits_existing_shards(spark, corpus):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(400)]
    old_directory, new_directory = (
        build_directory(corpus(*subset), 2000) for subset in (rows[:150], rows)
    )
    for old_shard, new_shard in collect_rows(
        corpus(*rows).select(
            old_directory.shard_of(spark), new_directory.shard_of(spark)
        )
    ):
        assert (
            new_shard >> (new_shard.bit_length() - old_shard.bit_length()) == old_shard
        )


def test_writes_all_edge_case_rows_and_only_unsplittable_shards_are_oversized(
    spark, corpus, tmp_path
):
    docs = corpus(*EDGE_CASE_ROWS)
    written_df = write_shards(docs, build_directory(docs, 25), str(tmp_path))
    assert collect_row_counts(written_df.drop("shard_id")) == collect_row_counts(
        docs.drop("shard_id")
    )
    oversized_df = written_df.join(
        Folder(spark, tmp_path).read("directory").where("oversized"), "shard_id"
    )
    assert sorted(collect_values(oversized_df, "doc_id")) == [4, 5, 6, 7, 7]


def test_empty_input_produces_one_empty_shard(spark, corpus, tmp_path):
    directory = build_directory(corpus(), 10)
    assert collect_rows(directory.table(spark), "prefix", "shard_docs") == [("", 0)]
    assert write_shards(corpus(), directory, str(tmp_path)).isEmpty()
    assert read_shards(spark, str(tmp_path), corpus((1, None))).isEmpty()


def test_only_hot_key_shard_is_written_by_multiple_tasks(spark, corpus, tmp_path):
    docs = corpus(*((i * (i % 3 > 0), generate_text(i, 20)) for i in range(150)))
    directory = build_directory(docs, 1500)
    written_df = write_shards(docs, directory, str(tmp_path))
    file_counts_df = written_df.groupBy("shard_id").agg(
        F.count_distinct("_metadata.file_path").alias("files")
    )
    assert collect_row_counts(
        file_counts_df.where("files > 1"), "shard_id"
    ) == collect_row_counts(directory.table(spark).where("oversized"), "shard_id")
    assert written_df.where("doc_id = 0").count() == 50


def test_key_lookup_prunes_unrelated_shards(spark, corpus, table, tmp_path):
    docs = corpus(
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(60)),
        (7, None),
        (None, "no id"),
    )
    directory = build_directory(docs, 1000)
    expected = collect_row_counts(
        write_shards(docs, directory, str(tmp_path)).where(
            "doc_id IN (7, 30) OR doc_id IS NULL"
        )
    )
    assert (
        read_directory(spark, str(tmp_path)).buckets.tolist()
        == directory.buckets.tolist()
    )
    assert read_shards(spark, str(tmp_path)).count() == 62

    keys = (7, 7, 30, 999, None)
    shard_ids_df = table("doc_id long", *keys).select(directory.shard_of(spark))
    required_partitions = {
        f"shard_id={shard_id}" for (shard_id,) in collect_rows(shard_ids_df)
    }
    for file in tmp_path.glob("shards.parquet/*/*.parquet"):
        if file.parent.name not in required_partitions:
            # Deliberately corrupt the other shards so that reading any of them would fail.
            file.write_bytes(b"not parquet")
    assert (
        collect_row_counts(
            read_shards(spark, str(tmp_path), table("doc_id int", *keys))
        )
        == expected
    )
    assert read_shards(spark, str(tmp_path), table("doc_id int")).isEmpty()


def test_missing_shard_directory_raises(spark, corpus, tmp_path):
    Folder(spark, tmp_path).write("shards", corpus((1, "half written")))
    with pytest.raises(MissingDatasetError, match="directory"):
        read_shards(spark, str(tmp_path))


def test_exceeding_max_shards_raises(corpus):
    with pytest.raises(ValueError, match="more than 3 shards"):
        build_directory(corpus(*EDGE_CASE_ROWS), 1, max_shards=3)


def test_query_assigns_each_document_to_exactly_one_shard(spark, typical_dir):
    assignments_df = queries.hash_shards(spark, typical_dir)
    assert collect_row_counts(assignments_df, "doc_id") == collect_row_counts(
        Folder(spark, typical_dir).read("documents"), "doc_id"
    )
    assert (
        assignments_df.groupBy("shard_id", "shard_bytes")
        .sum("n_bytes")
        .where("shard_bytes != `sum(n_bytes)`")
        .isEmpty()
    )
