"""Idempotent ``foreachBatch`` sinks for partitioned Parquet tables."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.copies import count_row_occurrences, collect_cluster_stats
from skyledger.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from skyledger.sources.folder import SUCCESS_MARKER_OPTION, Folder

STAGING_DIR = "merged_partitions"
KEY_RANGE, BATCH = LAYOUT = ("key_range", "batch")
MAX_KEY_RANGES = 1 << 16


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving all other partitions unchanged."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic").option(
        SUCCESS_MARKER_OPTION, False
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


@dataclass(frozen=True)
class DeduplicatingAppendSink:
    """Appends only rows not yet in the target table, so the table itself is the deduplication state.

    The table is partitioned by ``key_range``, an integer that rows arriving together tend to share, and a batch
    reads only the ranges it has rows for. Each batch writes its own subpartition within a range and is compared
    only with earlier batches. A replay therefore finds the same new rows and overwrites its previous output.

    One scan of the batch collects its ranges, their sizes and its heavily duplicated rows; existing rows are only
    counted. One shuffle deduplicates the batch, compares it with existing rows and clusters it by range for writing.
    ``expand`` transforms new rows into output rows and must preserve all input columns. Its joins may change the
    partitioning, so its output is rebalanced by range.
    """

    path: str
    key_range: Column
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        stats = collect_cluster_stats(batch_df, cluster_by=self._range())
        existing_df = self.stored_near(batch_df, batch_id, stats.sizes)
        if stats.sizes.total() > MAX_BROADCAST_ROWS:
            stats = replace(
                stats, sizes=stats.sizes + self._rows_per_range(existing_df)
            )
        occurrences_df = count_row_occurrences(
            batch_df, existing_df, cluster_by=self._range(), census=stats
        )
        new_df = occurrences_df.where("in_right = 0").select("row.*")
        expanded_df = self.expand(new_df)
        output_df = expanded_df.withColumns(
            {KEY_RANGE: self._range(), BATCH: F.lit(batch_id)}
        )
        replace_partitions(
            (
                output_df
                if expanded_df is new_df
                else output_df.hint("rebalance", KEY_RANGE)
            ),
            self.path,
            LAYOUT,
        )

    def stored_near(
        self,
        batch_df: DataFrame,
        batch_id: int,
        range_counts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Return candidate duplicates from earlier batches, listing and reading only this batch's key ranges.

        A few late rows can span many ranges, so a small batch broadcasts its row hashes to filter the existing
        rows without a shuffle. ``range_counts`` holds the batch's row count per range, if already computed.
        """
        spark = batch_df.sparkSession
        range_counts = (
            self._rows_per_range(batch_df) if range_counts is None else range_counts
        )
        partition_dirs = {f"{KEY_RANGE}={range_id}" for range_id in range_counts}
        paths = [
            f"{self.path}/{name}"
            for name in Folder(spark, self.path).entries()
            if name in partition_dirs
        ]
        reader = spark.read.schema(
            batch_df.withColumn(BATCH, F.lit(0).cast("long")).schema
        )
        existing_df = (
            reader.option("basePath", self.path) if paths else reader
        ).parquet(*paths)
        previous_df = existing_df.where(F.col(BATCH) < batch_id).select(
            *batch_df.columns
        )
        if not paths or sum(range_counts.values()) > MAX_BROADCAST_ROWS:
            return previous_df
        row_hash = F.xxhash64(*batch_df.columns)
        return previous_df.join(
            F.broadcast(batch_df.select(row_hash.alias("_hash"))),
            row_hash == F.col("_hash"),
            "semi",
        )

    def _rows_per_range(self, rows: DataFrame) -> Counter:
        return Counter(dict(rows.groupBy(self._range()).count().collect()))

    def _range(self) -> Column:
        """Return the key range modulo ``MAX_KEY_RANGES`` to bound the partition count. Null keys map to range 0."""
        return F.pmod(F.coalesce(self.key_range, F.lit(0)), F.lit(MAX_KEY_RANGES))


@dataclass(frozen=True)
class UpsertSink:
    """Upserts rows by ``keys``, rewriting only the partitions that a batch affects.

    Partition overwrite is not atomic, so a failure partway through could lose a partition's unchanged rows.
    The merged partitions are therefore committed to ``staging`` first, and a replayed batch resumes from
    there. ``partition_by`` must be a low-cardinality calendar period column.
    """

    folder: Folder
    name: str
    keys: Sequence[str]
    partition_by: str
    staging: Folder

    def __call__(self, updates_df: DataFrame, batch_id: int) -> None:
        output_df = (
            self._staged(updates_df, batch_id)
            if self.folder.exists(self.name)
            else updates_df
        )
        replace_partitions(
            output_df.hint("rebalance", self.partition_by),
            self.folder.path(self.name),
            [self.partition_by],
        )

    def _staged(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Stage and return the merged partitions, reusing any committed by an earlier attempt at this batch.

        ``updates_df`` is evaluated in either case, because that is what commits the stream's state.
        """
        updates_df.persist()
        try:
            partition_values = [
                row[0]
                for row in updates_df.select(self.partition_by).distinct().collect()
            ]
            if self._is_staged(batch_id):
                return self.staging.read(STAGING_DIR).drop("_batch")
            merged_df = self._merged(updates_df, partition_values).withColumn(
                "_batch", F.lit(batch_id)
            )
            return self.staging.write(STAGING_DIR, merged_df).drop("_batch")
        finally:
            updates_df.unpersist()

    def _is_staged(self, batch_id: int) -> bool:
        batch_filter = F.col("_batch") == batch_id
        return (
            self.staging.is_committed(STAGING_DIR)
            and not self.staging.read(STAGING_DIR).where(batch_filter).isEmpty()
        )

    def _merged(self, updates_df: DataFrame, partition_values: list) -> DataFrame:
        partition_col = F.col(self.partition_by)
        existing_df = updates_df.sparkSession.read.schema(updates_df.schema).parquet(
            self.folder.path(self.name)
        )
        affected_df = existing_df.where(
            partition_col.isin(partition_values)
            | (partition_col.isNull() & F.lit(None in partition_values))
        )
        return null_safe_join(
            affected_df, updates_df, self.keys, "left_anti"
        ).unionByName(updates_df)
