"""Pack tokenized documents into training sequences without splitting any document that fits in one.

Spark builds a histogram of piece lengths, a packing plan is fitted to it, and the n-th piece of each length
is assigned to the plan's n-th slot for that length. Each length is salted into slices, so no task holds all
of its pieces. Slots are computed from a few metadata columns, so the tokens are shuffled only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import counts_to_offsets, offsets_to_run_ids, concat_ranges
from skyledger.llm.batches import (
    Columns,
    records_to_binary,
    add_package_to_worker_path,
    select_valid_docs,
    map_texts,
)
from skyledger.llm.packing_plan import PackingPlan, plan_packs
from skyledger.llm.tokenizing import encoder_for, broadcast_vocabulary
from skyledger.operators.ranking import exclusive_running_sum
from skyledger.session import materialize

# For larger capacities, lengths are rounded up into this many bins to bound the number of patterns.
MAX_PLANNED_LENGTHS = 2048
SLICES_PER_LENGTH = 1024


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents longer than ``capacity``.

    Every piece of a document except the first has exactly ``capacity`` tokens. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset within the document), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).

    A null or empty text produces only ``end_id``. Duplicate rows are each encoded, rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder_for(vocabulary.value).encode(batch["text"], end_id)
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        row_idx = offsets_to_run_ids(counts_to_offsets(n_pieces))
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = n_tokens[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": start,
            "length": stop - start,
            "ids": records_to_binary(token_ids, counts_to_offsets(stop - start)),
        }

    return map_texts(
        select_valid_docs(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, using as few sequences as the plan allows.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises
    ``ValueError``. Input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Pieces of equal length are assigned based on their ids, so the result does not depend on
    partitioning.
    """
    spark = pieces.sparkSession
    add_package_to_worker_path(spark)
    n_bins = min(capacity, MAX_PLANNED_LENGTHS)
    indexed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    length = F.col("row.length").cast("long")
    piece_sizes = materialize(
        indexed_pieces.select(
            "number",
            F.struct("row.doc_id", "row.piece").alias("name"),
            length.alias("length"),
            F.when(length.between(1, capacity), F.ceil(length * n_bins / capacity))
            .otherwise(0)
            .alias("size"),
        ).withColumn("slice", F.pmod(F.xxhash64("name"), F.lit(SLICES_PER_LENGTH)))
    )
    histogram = np.zeros(n_bins + 1, np.int64)
    for size, count in piece_sizes.groupBy("size").count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    slot_index = spark.sparkContext.broadcast(
        _Places.of(plan_packs(histogram), histogram)
    )

    def lookup_sequence_id(size: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.array(slot_index.value.sequence_of(size.to_numpy(), rank.to_numpy()))

    offset = exclusive_running_sum(
        "length", Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    assigned = _rank_within_size(piece_sizes).withColumn(
        "sequence_id", F.arrow_udf(lookup_sequence_id, "long")("size", "rank")
    )
    layout = assigned.select("number", "sequence_id", offset.alias("offset"))
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(layout, "number").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


@dataclass(frozen=True)
class _Places:
    """Index of a packing plan's slots, ordered by size and stored as runs of consecutive sequence ids."""

    first_of_size: np.ndarray
    run_starts: np.ndarray
    run_sequences: np.ndarray

    @classmethod
    def of(cls, packs: PackingPlan, histogram: np.ndarray) -> "_Places":
        start_ids = counts_to_offsets([count for _, count in packs]).tolist()
        runs = sorted(
            (size, start_id, count)
            for (sizes, count), start_id in zip(packs, start_ids)
            for size in sizes
        )
        _, sequence_ids, counts = np.array(runs, np.int64).reshape(-1, 3).T
        return cls(
            counts_to_offsets(histogram), counts_to_offsets(counts), sequence_ids
        )

    def sequence_of(self, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        slot_idx = self.first_of_size[sizes] + ranks
        run_idx = np.searchsorted(self.run_starts, slot_idx, "right") - 1
        return self.run_sequences[run_idx] + slot_idx - self.run_starts[run_idx]


def _rank_within_size(piece_sizes: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each size, computed per slice because sizes can be heavily skewed."""
    preceding_count = exclusive_running_sum(
        "count", Window.partitionBy("size").orderBy("slice")
    )
    slice_offsets = (
        piece_sizes.groupBy("size", "slice")
        .count()
        .select("size", "slice", preceding_count.alias("first"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("size", "slice").orderBy("name", "number")
    )
    return piece_sizes.join(slice_offsets, ["size", "slice"]).withColumn(
        "rank", F.col("first") + rank_in_slice - 1
    )
