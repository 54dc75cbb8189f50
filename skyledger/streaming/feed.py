"""Read incoming files as a stream and start checkpointed queries on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.operators.cleaning import clean_table
from skyledger.schemas import STREAM_INPUT_SCHEMAS
from skyledger.session import brief_settings
from skyledger.sources.folder import Folder

# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """Source and query settings for a job that streams Parquet files from a directory tree.

    ``checkpoint`` stores the job's progress and state; it must be on shared storage and unique to
    this job. Restarting with the same checkpoint resumes the job. Without a trigger ``interval``, such
    as "5 minutes", the job processes the available files and stops. ``state_partitions`` is fixed on
    the first run and defaults to the session's shuffle partition count.

    By default the job tracks every file name, so no file is skipped because of its age. A ``file_horizon``
    such as "30d" bounds that tracking and ignores files older than the newest one by more than that duration.
    """

    arrivals: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    file_horizon: str | None = None

    def cleaned(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a stream of the named table's rows, cleaned but not deduplicated."""
        max_file_age = self.file_horizon or "36500d"
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": max_file_age,
        }
        stream_df = (
            spark.readStream.schema(STREAM_INPUT_SCHEMAS[table_name])
            .options(**options)
            .parquet(self.arrivals)
        )
        return clean_table(table_name, stream_df, drop_repeats=False)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with brief_settings(spark, {**STATE_STORE_SETTINGS, **shuffle_conf}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@dataclass(frozen=True)
class StreamingTable:
    """An output table and the streaming query that updates it."""

    spark: SparkSession
    query: StreamingQuery
    path: str
    schema: StructType
    layout_columns: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current table without its partition-only columns. The result is empty before the first write."""
        paths = [] if Folder(self.spark, self.path).is_empty() else [self.path]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.schema.names).drop(*self.layout_columns)

    def read_when_done(self) -> DataFrame:
        """Wait for the query to terminate, raising its error if it failed, then read the table."""
        self.query.awaitTermination()
        return self.read()
