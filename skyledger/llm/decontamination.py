"""Detect benchmark items in training documents, including edited or partially paraphrased copies.

Every word trigram of an item is a seed. Document trigrams are matched against the seeds, and the
passage around each hit is scored against the item with Smith-Waterman alignment.

Frequent trigrams are not filtered out, so a document's matches do not depend on the rest of the
corpus. A cheap upper bound on the score prunes spurious hits before alignment where possible.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.alignment import MATCH, SeedIndex
from skyledger.llm.arrays import counts_to_offsets, concat_ranges
from skyledger.llm.batches import (
    Columns,
    select_valid_docs,
    map_batches,
    slice_by_size,
    slice_texts,
    to_valid_utf8,
)
from skyledger.llm.words import Words
from skyledger.operators.joins import broadcast_if_small
from skyledger.session import materialize

SEED_WORDS = 3
MIN_EVIDENCE_WORDS = 7
BLOCK_BYTES = 16 << 20

_ROWS_PER_BATCH = 1 << 16
_OVERLAPS_SCHEMA = (
    "doc_id long, item_id long, score long, similarity double, matched_words long, item_words long, "
    "start long, end long"
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    sufficient_words: int = 13,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in that document.

    Word comparison ignores case and punctuation; a matching word scores 2, and a substitution, deletion or
    insertion costs 1. ``similarity`` is ``score`` divided by the score of an exact copy. A passage matches if
    it reaches ``min_similarity`` or the score of ``sufficient_words`` exact words. A short item must reach the
    score of ``MIN_EVIDENCE_WORDS`` exact words or match in full. ``start`` and ``end`` are the character offsets
    of the best passage, with ties going to the earliest. Alignment is only guaranteed for passages that share
    three consecutive words with the item.

    The benchmark is broadcast in blocks of about ``block_bytes``. The corpus is scanned once per block and
    never shuffled. Null texts and texts shorter than three words never match.
    Rows with a null id are dropped, rows with the same id are grouped, and other columns are ignored.
    The result is empty if either input is empty.
    """
    valid_docs = select_valid_docs(docs)
    items = (
        benchmark.select(
            F.col("item_id").cast("long"), to_valid_utf8("text").alias("text")
        )
        .dropna()
        .distinct()
    )
    n_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
        1,
    )
    match_dfs = []
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        match_dfs.append(
            _find_matching_passages(
                valid_docs, block.combine_chunks(), min_similarity, sufficient_words
            )
        )

    passage = F.struct(
        "score",
        -F.col("start"),
        "similarity",
        "matched_words",
        "item_words",
        "start",
        "end",
    )
    best_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.max(passage).alias("best"))
    )
    return best_df.select(
        "doc_id", "item_id", *(f"best.{name}" for name in match_dfs[0].columns[2:])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_overlaps` and rows with a null id. Other rows are unchanged."""
    contaminated_ids = broadcast_if_small(
        materialize(
            find_benchmark_overlaps(docs, benchmark, min_similarity).select("doc_id")
        )
    )
    keyed_df = docs.select("doc_id", F.struct("*").alias("row")).where(
        F.col("doc_id").isNotNull()
    )
    return keyed_df.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def _deduplicate_word_sequences(
    items: pa.Table,
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the distinct word sequences, the item ids grouped by sequence, and the offsets of those groups."""
    words = Words.folded(items["text"])
    rows_by_sequence = defaultdict(list)
    for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        rows_by_sequence[words.hashes[start:stop].tobytes()].append(row)
    order = np.fromiter(chain.from_iterable(rows_by_sequence.values()), np.int64)
    offsets = counts_to_offsets([len(group) for group in rows_by_sequence.values()])
    return (
        Words.folded(items["text"].take(order[offsets[:-1]])),
        items["item_id"].to_numpy()[order],
        offsets,
    )


def _find_matching_passages(
    docs: DataFrame, items: pa.Table, min_similarity: float, sufficient_words: int
) -> DataFrame:
    """Return the corpus passages that reach the score threshold for any item in one benchmark block.

    Items with identical word sequences are aligned once, and the passage is reported for each item id.
    """
    words, *id_arrays = _deduplicate_word_sequences(items)
    index = SeedIndex.of(
        words, SEED_WORDS, words.grams(SEED_WORDS)[0], drift=0.5, repeats=True
    )
    min_words = np.maximum(
        np.minimum(words.counts, MIN_EVIDENCE_WORDS), min_similarity * words.counts
    )
    block = index, *id_arrays, MATCH * np.minimum(min_words, sufficient_words)
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def align_slice(rows: pa.RecordBatch) -> Iterator[Columns]:
        seed_index, item_ids, id_offsets, min_scores = broadcast_block.value
        doc_words = Words.folded(rows["text"])
        n_ids = np.diff(id_offsets)
        for alignments in seed_index.copies(doc_words, min_scores):
            for chunk in slice_by_size(n_ids[alignments["reference"]], _ROWS_PER_BATCH):
                ref_ids = alignments["reference"][chunk]
                matches = np.repeat(alignments[chunk], n_ids[ref_ids])
                lengths = seed_index.lengths[matches["reference"]]
                start, end = doc_words.characters(matches["first"], matches["stop"])
                yield {
                    "doc_id": rows["doc_id"].take(matches["text"]),
                    "item_id": item_ids[
                        concat_ranges(id_offsets[ref_ids], n_ids[ref_ids])
                    ],
                    "score": matches["score"],
                    "similarity": matches["score"] / (MATCH * lengths),
                    "matched_words": matches["matched"],
                    "item_words": lengths,
                    "start": start,
                    "end": end,
                }

    def align_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_texts(batch["text"]):
            yield from align_slice(batch[chunk])

    matches_df = materialize(map_batches(docs, align_batch, _OVERLAPS_SCHEMA))
    broadcast_block.unpersist()
    return matches_df
