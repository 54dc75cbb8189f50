"""Checkpointing for jobs with many large stages."""

from pyspark.sql import DataFrame

from skyledger.session import brief_settings, materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark delete its shuffle files immediately afterwards.

    Otherwise, shuffle files accumulate on the executors' disks until the next garbage collection.
    """
    with brief_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        query = df.select("*")
    return materialize(query)
