"""Tests for the command-line options of the corpus jobs."""

from skyledger.llm.__main__ import main
from skyledger.llm.sharding import read_directory, read_shards
from tests.llm.corpora import generate_text


def test_shard_bytes_option_limits_shard_size(spark, corpus, folder):
    folder("tables").write(
        "documents",
        corpus(*((doc_id, generate_text(doc_id, 20)) for doc_id in range(20))),
    )
    main(
        [
            "hash_shards",
            "--tables",
            folder("tables").root,
            "--to",
            folder("out").root,
            "--shard-bytes",
            "900",
        ],
        spark,
    )
    shards_path = folder("out/hash_shards").root
    assert 0 < read_directory(spark, shards_path).buckets["n_bytes"].max() <= 900
    assert read_shards(spark, shards_path).count() == 20
