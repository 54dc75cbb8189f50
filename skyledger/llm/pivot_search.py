"""Exact top-k search by inner product over a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance from it. For a query ``q`` and a vector ``x``
assigned to the pivot ``p``, the triangle inequality gives ``|q - x| >= | |q - p| - |x - p| |``, and therefore

    q . x  =  (|q|^2 + |x|^2 - |q - x|^2) / 2  <=  (|q|^2 + |x|^2 - (|q - p| - |x - p|)^2) / 2.

A query first searches one cell of its nearest pivot to get a lower bound (``floor``) on its k-th score. It
then probes only the pivots whose upper bound reaches that floor. Within a cell it scans annuli (ranges of
pivot distance) in descending order of upper bound, and stops when the bound falls below its current k-th score.

Routing queries to cells is the largest shuffle, so components are serialized as the smallest integer type that fits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
)
from skyledger.llm.batches import (
    Columns,
    records_to_binary,
    binary_to_records,
    map_batches,
    map_partitions,
)
from skyledger.session import materialize

MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16
CELL_COMPONENTS = 1 << 22
ANNULUS_ROWS = 256
_LLOYD_STEPS = 5
_ROWS_PER_BLOCK = 1024
_MAX_SQUARED_NORM = float(1 << 62)
_MIN_SCORE = -(1 << 63)
# Upper bounds are increased by this fraction of the squared norms to absorb floating-point error.
_TOLERANCE = 1e-6

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` component multiplied by ``scale`` and floored.

    A row is dropped if its id, its vector or a component is null, if a component is not finite, or if
    the norm is so large that a score could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    scaled_df = embeddings.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
    valid_df = scaled_df.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    )


@dataclass(frozen=True)
class _PivotIndex:
    """Per-pivot metadata: coordinates, min and max distance and max squared norm of its vectors, and cell offsets."""

    pivots: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    squared_norm: np.ndarray
    cell_bounds: np.ndarray
    entry_type: np.dtype


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their ``cell`` and ``distance``. Large pivots are hash-partitioned into several cells."""

    entries: DataFrame
    directory: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, *, cell_components: int = CELL_COMPONENTS
    ) -> "PivotIndex":
        """Build an index over rows of ``vec_id`` and integer ``vector``. Shorter vectors are zero-padded.

        The pivots are k-means centroids of a sample of at most ``MAX_PIVOTS * SAMPLE_PER_PIVOT`` rows.
        They affect only how much can be pruned, never the result.
        """
        sc = vectors.sparkSession.sparkContext
        count, dim, max_magnitude = vectors.selectExpr(
            "count(*)",
            "greatest(max(size(vector)), 1)",
            "greatest(max(array_max(vector)), -min(array_min(vector)), 0)",
        ).first()
        pivots = _fit_pivots(vectors, count, dim)
        entry_type = _record_dtype(dim, _signed_int_bytes(max_magnitude), "id")
        assigned_df = materialize(
            _assign_nearest_pivot(vectors, sc.broadcast(pivots), entry_type)
        )

        stats_df = assigned_df.groupBy("pivot").agg(
            F.min("distance"), F.max("distance"), F.max("squared_norm"), F.count("*")
        )
        pivot_stats = np.zeros((4, len(pivots)))
        for pivot, *stats in stats_df.collect():
            pivot_stats[:, pivot] = stats
        cell_bounds = counts_to_offsets(
            np.ceil(pivot_stats[3] / max(cell_components // dim, 1)).astype(np.int64)
        )
        start, stop = (
            F.lit(bounds)[F.col("pivot")]
            for bounds in (cell_bounds[:-1], cell_bounds[1:])
        )
        cell = start + F.pmod(F.xxhash64("record"), stop - start)
        entries = assigned_df.select(cell.alias("cell"), "distance", "record")
        return cls(
            entries,
            sc.broadcast(
                _PivotIndex(pivots, *pivot_stats[:3], cell_bounds, entry_type)
            ),
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the ``k`` highest inner products for each query (``vec_id``, ``vector``), excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and a
        query with fewer than ``k`` candidates returns them all. Duplicate indexed rows are separate candidates.
        Queries are deduplicated by id, keeping the minimum vector. An empty index or query set gives an empty result.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        unique_queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
        initial_top_k = self._best(
            unique_queries.withColumn("floor", F.lit(_MIN_SCORE)), k, home_only=True
        )
        floors = initial_top_k.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        bounded_queries = unique_queries.join(floors, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_MIN_SCORE))
        )
        return self._best(bounded_queries, k, home_only=False)

    def _best(self, queries: DataFrame, k: int, home_only: bool) -> DataFrame:
        """Route query blocks to cells and return the top ``k`` per query.

        Each task holds one cell in memory at a time and streams that cell's query blocks.
        """
        directory = self.directory

        def route_queries(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                yield from _visits(
                    batch.slice(start, _ROWS_PER_BLOCK), directory.value, home_only
                )

        routed_df = map_batches(queries, route_queries, "cell long, record binary")
        colocated_df = self.entries.unionByName(
            routed_df, allowMissingColumns=True
        ).repartition("cell")
        colocated_df = colocated_df.sortWithinPartitions(
            "cell", F.asc_nulls_last("distance")
        )
        candidates_df = map_partitions(
            colocated_df,
            lambda batches: _search_cells(batches, directory.value, k),
            _NEIGHBOURS_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


class Cell:
    """Vectors assigned to one pivot, sorted by distance and split into annuli."""

    def __init__(self, pivot: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.pivot = pivot
        self.ids = ids
        self.vectors = vectors
        distances = np.linalg.norm(vectors - pivot, axis=1)
        starts = np.arange(0, len(ids), ANNULUS_ROWS)
        self.inner = np.minimum.reduceat(distances, starts)
        self.outer = np.maximum.reduceat(distances, starts)
        self.squared_norm = np.maximum.reduceat(_squared_norms(vectors), starts)
        self.compared = 0

    def search(
        self, query_ids: np.ndarray, floors: np.ndarray, queries: np.ndarray, k: int
    ) -> Columns:
        """Return each query's top ``k`` matches in this cell, excluding scores below its floor."""
        distances = _pairwise_distances(queries, self.pivot[None])
        upper_bounds = _score_upper_bounds(
            queries, distances, self.inner, self.outer, self.squared_norm
        )
        scores = np.full((len(queries), k), _MIN_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        for annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = upper_bounds[np.arange(len(queries)), annuli] >= np.maximum(
                floors, scores[:, -1]
            )
            if not is_active.any():
                break
            for annulus in np.unique(annuli[is_active]):
                rows = np.flatnonzero(is_active & (annuli == annulus))
                annulus_slice = slice(
                    annulus * ANNULUS_ROWS, (annulus + 1) * ANNULUS_ROWS
                )
                products = _inner_products(queries[rows], self.vectors[annulus_slice])
                products[
                    (query_ids[rows, None] == self.ids[annulus_slice])
                    | (products < floors[rows, None])
                ] = _MIN_SCORE
                self.compared += products.size
                has_candidate = products.max(axis=1) >= np.maximum(
                    scores[rows, -1], _MIN_SCORE + 1
                )
                rows = rows[has_candidate]
                products = products[has_candidate]
                all_scores = np.hstack([scores[rows], products])
                all_ids = np.hstack(
                    [
                        ids[rows],
                        np.broadcast_to(self.ids[annulus_slice], products.shape),
                    ]
                )
                top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
                scores[rows], ids[rows] = (
                    np.take_along_axis(values, top_k, 1)
                    for values in (all_scores, all_ids)
                )
        query_idx, rank_idx = np.nonzero(scores > _MIN_SCORE)
        return {
            "query_id": query_ids[query_idx],
            "vec_id": ids[query_idx, rank_idx],
            "score": scores[query_idx, rank_idx],
        }


def _fit_pivots(vectors: DataFrame, count: int, dim: int) -> np.ndarray:
    if not count:
        return np.zeros((1, dim))
    n_pivots = min(math.ceil(math.sqrt(count) / 4), MAX_PIVOTS)
    sample_size = n_pivots * SAMPLE_PER_PIVOT
    sample_key = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / float(1 << 53)
    sample_table = (
        vectors.where(sample_key < 2 * sample_size / count)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = np.vstack(
        [_to_matrix(sample_table["vector"].combine_chunks(), dim), np.zeros(dim)]
    )
    pivots = sample[:n_pivots]
    for _ in range(_LLOYD_STEPS):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_nearest_pivot(
    vectors: DataFrame, pivots: Broadcast, entry_type: np.dtype
) -> DataFrame:
    """Return each vector's nearest ``pivot``, its ``distance`` and a binary ``record`` of its id and components."""

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            matrix = _to_matrix(block["vector"], pivots.value.shape[1])
            nearest = _pairwise_distances(matrix, pivots.value).argmin(axis=1)
            records = np.rec.fromarrays([block["vec_id"], matrix], entry_type)
            yield {
                "pivot": nearest,
                "distance": np.linalg.norm(matrix - pivots.value[nearest], axis=1),
                "squared_norm": _squared_norms(matrix),
                "record": records_to_binary(records, np.arange(len(block) + 1)),
            }

    schema = "pivot int, distance double, squared_norm double, record binary"
    return map_batches(vectors.select("vec_id", "vector"), assign_batch, schema)


def _visits(
    block: pa.RecordBatch, directory: _PivotIndex, home_only: bool
) -> Iterator[Columns]:
    """Yield one payload per cell to probe: the component size in bytes, then the query ids, floors and vectors."""
    dim = directory.pivots.shape[1]
    ids = block["query_id"].to_numpy()
    floors = block["floor"].to_numpy()
    queries = _to_matrix(block["vector"], dim)
    component_bytes = _signed_int_bytes(int(np.abs(queries).max()))
    records = np.rec.fromarrays(
        [ids, floors, queries], _record_dtype(dim, component_bytes, "id", "floor")
    )
    distances = _pairwise_distances(queries, directory.pivots)
    n_cells = np.diff(directory.cell_bounds)
    if home_only:
        nearest = np.where(n_cells > 0, distances, np.inf).argmin(axis=1)
        cells = directory.cell_bounds[nearest] + ids % np.maximum(n_cells[nearest], 1)
        for cell in np.unique(cells[n_cells[nearest] > 0]):
            yield {
                "cell": [cell],
                "record": [bytes([component_bytes]) + records[cells == cell].tobytes()],
            }
        return
    upper_bounds = _score_upper_bounds(
        queries,
        distances,
        directory.nearest,
        directory.farthest,
        directory.squared_norm,
    )
    should_probe = upper_bounds >= floors[:, None]
    for pivot in np.flatnonzero(should_probe.any(axis=0)):
        payload = bytes([component_bytes]) + records[should_probe[:, pivot]].tobytes()
        for cell in range(*directory.cell_bounds[pivot : pivot + 2]):
            yield {"cell": [cell], "record": [payload]}


def _search_cells(
    batches: Iterator[pa.RecordBatch], directory: _PivotIndex, k: int
) -> Iterator[Columns]:
    """Search a partition sorted so that each cell's vectors precede its query rows, which have a null distance."""
    dim = directory.pivots.shape[1]
    current_cell_id = None
    entry_chunks = []
    cell = None
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        for start, stop in pairwise(find_run_offsets(cell_ids).tolist()):
            if cell_ids[start] != current_cell_id:
                current_cell_id = cell_ids[start]
                entry_chunks = []
                cell = None
            query_start = stop - batch["distance"][start:stop].null_count
            entry_chunks.append(
                binary_to_records(
                    batch["record"][start:query_start], directory.entry_type
                )[0]
            )
            for query_block in batch["record"][query_start:stop]:
                if cell is None:
                    entries = np.concatenate(entry_chunks)
                    pivot = directory.pivots[
                        np.searchsorted(directory.cell_bounds, current_cell_id, "right")
                        - 1
                    ]
                    cell = Cell(pivot, entries["id"], entries["vector"])
                payload = query_block.as_py()
                queries = np.frombuffer(
                    payload, _record_dtype(dim, payload[0], "id", "floor"), offset=1
                )
                yield cell.search(
                    queries["id"],
                    queries["floor"],
                    queries["vector"].astype(np.int64),
                    k,
                )


def _signed_int_bytes(magnitude: int) -> int:
    """Return the size in bytes of the smallest signed integer type that holds ``magnitude`` and its negative."""
    return np.min_scalar_type(-magnitude - 1).itemsize


def _record_dtype(dim: int, component_bytes: int, *leading_fields: str) -> np.dtype:
    return np.dtype(
        [
            *((name, "<i8") for name in leading_fields),
            ("vector", f"<i{component_bytes}", (dim,)),
        ]
    )


def _score_upper_bounds(
    queries: np.ndarray,
    distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    squared_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product for each query and annulus."""
    min_distance = np.maximum(
        np.maximum(inner_radius - distances, distances - outer_radius), 0
    )
    norms = _squared_norms(queries)[:, None] + squared_norm
    return (norms - min_distance**2) / 2 + _TOLERANCE * (norms + distances**2) + 1


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` columns. Truncated components would only be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), np.int64)
    matrix[
        offsets_to_run_ids(counts_to_offsets(lengths)),
        concat_ranges(np.zeros(len(lengths), np.int64), lengths),
    ] = vectors.flatten()
    return matrix[:, :dim]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * vectors.astype(float) @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float matmul when every partial sum fits in 52 bits."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < float(1 << 104):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T
