"""Size-bounded sharding using extendible hashing.

A shard holds the rows whose key hashes start with its prefix. Starting from the empty prefix, a bucket
is split on its next bit only if it exceeds the byte limit. As the corpus grows, each shard is therefore
either kept or split, and rows never move between existing shards.

Spark aggregates byte counts by progressively longer prefixes, several bits per pass and only within
oversized buckets. Only those aggregates and the directory (one entry per shard) reach the driver.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.arrays import counts_to_offsets
from skyledger.llm.batches import add_package_to_worker_path
from skyledger.session import materialize, create_small_dataframe
from skyledger.sources.folder import Folder

HASH_BITS = 62
MAX_SHARDS = 2_000_000
_BITS_PER_PASS = 3
_SHARDS = "shards"
_SETTINGS = "settings"
_DIRECTORY = "directory"

_BUCKET_DTYPE = np.dtype(
    [("start", "i8"), ("depth", "i8"), ("n_docs", "i8"), ("n_bytes", "i8")]
)


@dataclass(frozen=True)
class ShardDirectory:
    """Sorted buckets covering the hash space. A bucket's hashes share their first ``depth`` bits with ``start``."""

    buckets: np.ndarray
    max_bytes: int
    key: str

    @property
    def global_depth(self) -> int:
        return int(self.buckets["depth"].max())

    def shard_ids(self) -> np.ndarray:
        """Return shard ids: a 1 bit followed by the prefix, so shard ``n`` splits into ``2n`` and ``2n + 1``."""
        depth = self.buckets["depth"]
        return 1 << depth | self.buckets["start"] >> (HASH_BITS - depth)

    def shard_of(self, spark: SparkSession) -> Column:
        """Return the shard id for each row's key, including keys not seen when the directory was built."""
        return self._looked_up(spark, self.shard_ids())

    def part_counts(self) -> np.ndarray:
        """Return the number of write partitions per shard. Only oversized shards have more than one."""
        return np.maximum(
            np.minimum(
                -(-self.buckets["n_bytes"] // self.max_bytes), self.buckets["n_docs"]
            ),
            1,
        )

    def part_of(self, spark: SparkSession) -> Column:
        """Return a salt that spreads rows over their shard's write partitions, or null if it has only one."""
        n_parts = self._looked_up(spark, self.part_counts())
        return F.when(
            n_parts > 1, F.pmod(F.xxhash64("text", F.spark_partition_id()), n_parts)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per shard with its ``shard_id``, binary ``prefix``, depths, size and ``oversized`` flag."""
        ids = self.shard_ids()
        columns = {
            "shard_id": ids,
            "prefix": [f"{shard_id:b}"[1:] for shard_id in ids.tolist()],
            "local_depth": self.buckets["depth"].astype(np.int32),
            "global_depth": np.full(len(ids), self.global_depth, np.int32),
            "shard_docs": self.buckets["n_docs"].copy(),
            "shard_bytes": self.buckets["n_bytes"].copy(),
            "oversized": self.buckets["n_bytes"] > self.max_bytes,
        }
        return spark.createDataFrame(pa.table(columns))

    def _looked_up(self, spark: SparkSession, shard_values: np.ndarray) -> Column:
        add_package_to_worker_path(spark)
        broadcast_lookup = spark.sparkContext.broadcast(
            (self.buckets["start"].copy(), shard_values)
        )

        def look_up(hashes: pa.Array) -> pa.Array:
            starts, values = broadcast_lookup.value
            return pa.array(
                values[np.searchsorted(starts, hashes.to_numpy(), "right") - 1]
            )

        return F.arrow_udf(look_up, "long")(key_hash(self.key))


def key_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def build_directory(
    docs: DataFrame,
    max_bytes: int,
    *,
    key: str = "doc_id",
    max_shards: int = MAX_SHARDS,
) -> ShardDirectory:
    """Build a shard directory by splitting buckets until each holds at most ``max_bytes`` of UTF-8 text.

    Rows with equal keys, including null keys, share a hash and cannot be split. If they exceed the limit,
    as a single very long text can, they get a dedicated shard flagged as oversized. Null text counts as
    zero bytes, and empty input yields one empty shard. Raises ``ValueError`` if more than ``max_shards``
    shards are needed.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    sizes_df = materialize(
        docs.select(key_hash(key).alias("hash"), text_bytes().alias("n_bytes"))
    )
    n_docs, n_bytes = sizes_df.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    root = np.array([(0, 0, n_docs, n_bytes)], _BUCKET_DTYPE)
    leaves, oversized = (root, root[:0]) if n_bytes <= max_bytes else (root[:0], root)
    estimated_shards = min(math.ceil(n_bytes / max_bytes), n_docs)
    depth = estimated_shards.bit_length() + 1
    while (
        len(oversized)
        and max(estimated_shards, len(leaves) + len(oversized)) <= max_shards
    ):
        new_leaves, oversized = _split(
            oversized,
            _aggregate_by_prefix(sizes_df, oversized, depth),
            depth,
            max_bytes,
        )
        leaves = np.concatenate([leaves, new_leaves])
        depth = min(depth + _BITS_PER_PASS, HASH_BITS)
    if len(oversized) or len(leaves) > max_shards:
        raise ValueError(
            f"A limit of {max_bytes} bytes needs more than {max_shards} shards."
        )
    return ShardDirectory(leaves[np.argsort(leaves["start"])], max_bytes, key)


def write_shards(docs: DataFrame, directory: ShardDirectory, folder: str) -> DataFrame:
    """Write the rows partitioned by shard, then the shard directory, and return the stored rows.

    All rows and columns are preserved, including duplicates. A ``shard_id`` column is added or replaced.
    Each shard is one file, except that an oversized shard with a hot key is salted across several tasks
    and files. Fails if the folder already contains shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    sharded_df = docs.withColumn("shard_id", directory.shard_of(spark))
    partitioned_df = sharded_df.repartition(
        int(directory.part_counts().sum()), "shard_id", directory.part_of(spark)
    )
    partitioned_df.write.partitionBy("shard_id").parquet(
        target.path(_SHARDS), compression="zstd"
    )
    settings = directory.key, directory.max_bytes, sharded_df.schema.json()
    target.write(
        _SETTINGS,
        create_small_dataframe(
            spark, [settings], "key string, max_bytes long, schema string"
        ),
    )
    target.write(_DIRECTORY, directory.table(spark))
    return spark.read.schema(sharded_df.schema).parquet(target.path(_SHARDS))


def read_directory(spark: SparkSession, folder: str) -> ShardDirectory:
    """Load the shard directory written by :func:`write_shards`, collecting one row per shard."""
    source = Folder(spark, folder)
    shards = source.read(_DIRECTORY).drop("prefix").toArrow()
    settings = source.read(_SETTINGS).first()
    buckets = np.empty(len(shards), _BUCKET_DTYPE)
    for field, column in {
        "depth": "local_depth",
        "n_docs": "shard_docs",
        "n_bytes": "shard_bytes",
    }.items():
        buckets[field] = shards[column].to_numpy()
    buckets["start"] = (shards["shard_id"].to_numpy() - (1 << buckets["depth"])) << (
        HASH_BITS - buckets["depth"]
    )
    return ShardDirectory(
        buckets[np.argsort(buckets["start"])], settings["max_bytes"], settings["key"]
    )


def read_shards(
    spark: SparkSession, folder: str, lookup_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored rows, or only those whose key appears in the same-named column of ``lookup_df``.

    Lookups use the directory to prune shards that cannot contain the requested keys. Matching is
    null-safe, and duplicate or unknown keys add no rows. Fails if the write did not complete.
    """
    source = Folder(spark, folder)
    source.require([_DIRECTORY])
    schema = StructType.fromJson(json.loads(source.read(_SETTINGS).first()["schema"]))
    stored_df = spark.read.schema(schema).parquet(source.path(_SHARDS))
    if lookup_df is None:
        return stored_df
    directory = read_directory(spark, folder)
    key = directory.key
    keys_df = lookup_df.select(
        F.col(key).cast(schema[key].dataType).alias(key)
    ).distinct()
    shard_ids = (
        keys_df.select(directory.shard_of(spark)).distinct().toArrow()[0].to_pylist()
    )
    return stored_df.where(F.col("shard_id").isin(shard_ids)).join(
        keys_df, stored_df[key].eqNullSafe(keys_df[key]), "left_semi"
    )


def _aggregate_by_prefix(
    sizes_df: DataFrame, buckets: np.ndarray, depth: int
) -> pa.Table:
    """Return the row count, bytes and min/max hash per ``depth``-bit prefix in the buckets, sorted by prefix.

    The buckets are safe to broadcast because the caller has checked that there are at most ``max_shards``.
    """
    starts_df = sizes_df.sparkSession.createDataFrame(
        pa.table({"start": buckets["start"].copy()})
    )
    matched_df = sizes_df.join(
        F.broadcast(starts_df),
        _prefix_start(int(buckets["depth"][0])) == F.col("start"),
        "left_semi",
    )
    stats_df = matched_df.groupBy(_prefix_start(depth).alias("start")).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    return stats_df.toArrow().sort_by("start")


def _split(
    buckets: np.ndarray, prefix_stats: pa.Table, max_depth: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split oversized buckets of equal depth down to ``max_depth``. Return the leaves and the buckets left to split."""
    starts, min_hashes, max_hashes = (
        prefix_stats[name].to_numpy() for name in ("start", "lowest", "highest")
    )
    cumulative_sums = {
        name: counts_to_offsets(prefix_stats[name].to_numpy())
        for name in ("n_docs", "n_bytes")
    }
    leaves = []
    for depth in range(buckets["depth"][0], max_depth + 1):
        width = 1 << (HASH_BITS - depth)
        start_idx, stop_idx = np.searchsorted(
            starts, [buckets["start"], buckets["start"] + width]
        )
        for name, cumulative in cumulative_sums.items():
            buckets[name] = cumulative[stop_idx] - cumulative[start_idx]
        should_split = buckets["n_bytes"] > max_bytes
        should_split[should_split] = (
            min_hashes[start_idx[should_split]] < max_hashes[stop_idx[should_split] - 1]
        )
        leaves.append(buckets[~should_split])
        buckets = buckets[should_split]
        if depth < max_depth:
            buckets = np.repeat(buckets, 2)
            buckets["start"][1::2] += width // 2
            buckets["depth"] += 1
    return np.concatenate(leaves), buckets


def _prefix_start(depth: int) -> Column:
    return F.shiftleft(F.shiftright("hash", HASH_BITS - depth), HASH_BITS - depth)
