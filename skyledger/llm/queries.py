"""Predefined queries that run the corpus operators on the tables in one folder.

The folder contains ``documents`` (doc_id, text, lang) and, depending on the query, ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import sharding
from skyledger.llm.decontamination import find_benchmark_overlaps
from skyledger.llm.language import fit_language_model, with_language
from skyledger.llm.licenses import with_licenses
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.packing import pack_pieces, split_into_pieces
from skyledger.llm.pivot_search import PivotIndex, quantize_embeddings
from skyledger.llm.quality import fit_quality_model, with_quality
from skyledger.llm.repeats import cut_repeated_spans
from skyledger.llm.sampling import held_out
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import resolve_tokenizer_path
from skyledger.session import new_work_folder
from skyledger.sources.folder import Folder

SHARD_BYTES = 8 << 20
SEQUENCE_TOKENS = 2048
GOOD_QUALITY_THRESHOLD = 0.7


def hash_shards(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards (8 MiB of text by default) and return each document's shard."""
    docs = Folder(spark, folder).read("documents")
    directory = sharding.build_directory(docs, shard_bytes)
    sharded_docs = sharding.write_shards(
        docs, directory, work_dir or new_work_folder(spark, "shards")
    )
    shards = directory.table(spark)
    assignments = sharded_docs.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard_id"
    )
    return assignments.join(shards, "shard_id").select(
        "doc_id", "n_bytes", *shards.columns
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose two-word shingle sets are at least 80% similar, and keep the first of each group."""
    return find_near_duplicate_groups(
        Folder(spark, folder).read("documents"), shingle_words=2, threshold=0.8
    )


def seekable_tokens(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset and checksum."""
    output_dir = work_dir or new_work_folder(spark, "tokens")
    docs = Folder(spark, folder).read("documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per licence match in each document, or a single row with nulls if it has no match."""
    scanned_docs = with_licenses(Folder(spark, folder).read("documents"))
    return scanned_docs.select("doc_id", F.inline_outer("matches")).drop("template")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, and return each piece's position and checksum."""
    pieces = build_training_pieces(
        Folder(spark, folder).read("documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces that fit a training sequence, with their token ids and a checksum of the ids."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        0,
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = quantize_embeddings(Folder(spark, folder).read("embeddings"))
    return PivotIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document, and return a digest of the remaining words."""
    deduplicated_docs = cut_repeated_spans(
        Folder(spark, folder).read("documents"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        F.size("repeats").alias("n_repeats"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the 25% held-out fold."""
    tables = Folder(spark, folder)
    docs = tables.read("documents")
    scored_docs = with_quality(
        docs, fit_quality_model(docs, tables.read("labels").where(~held_out()))
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% held-out fold."""
    docs = Folder(spark, folder).read("documents")
    predictions = with_language(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a copy of a benchmark item, with the item and the aligned passage."""
    tables = Folder(spark, folder)
    return find_benchmark_overlaps(tables.read("documents"), tables.read("benchmark"))


def get_query_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query. Only available for queries expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
