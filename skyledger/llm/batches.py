"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

Columns = Mapping[str, object]

# Bytes of text processed per slice. The intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19


def select_valid_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing invalid UTF-8 with U+FFFD."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8("text").alias("text"),
    )


def to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices that exceed ``target_size`` by at most their last item."""
    offsets = np.cumsum(sizes) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        SLICE_BYTES,
    )


def resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields name-to-column mappings, casting them to ``schema``."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = resolve_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, schema=arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    return map_partitions(
        df, lambda batches: (cols for batch in batches for cols in func(batch)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of rows, each bounded by the size of its ``text`` column."""
    return map_batches(
        df,
        lambda batch: (func(batch[chunk]) for chunk in slice_texts(batch["text"])),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
) -> Callable[[str], Column]:
    """Broadcast a function over text arrays, such as a model method, and wrap it as an Arrow UDF."""
    add_package_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(texts[chunk]) for chunk in slice_texts(texts)]
        )

    return lambda column: F.arrow_udf(apply, return_type)(to_valid_utf8(column))


def records_to_binary(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each run ``records[bounds[i]:bounds[i + 1]]`` as one binary value."""
    offsets = (np.asarray(bounds) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_to_records(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values into a flat record array and the offsets of each value within it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    records = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return records, (offsets - offsets[0]) // records.itemsize


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, project_root])
        )
