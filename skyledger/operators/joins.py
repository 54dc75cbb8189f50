"""Join helpers, including left lookups and a salted left join for skewed keys.

Lookup tables are never forced to broadcast. Spark broadcasts one when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import named
from skyledger.operators.columns import prefix_columns
from skyledger.session import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

# A key is treated as skewed once it would fill more than a quarter of a balanced shuffle partition.
SLICES_PER_PARTITION = 4
KEY_SAMPLE_FRACTION = 0.01


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Spark has no size statistics for a checkpoint and would start shuffling the large side before measuring it.
    Pass a known upper bound as ``rows`` to skip the count.
    """
    return (
        F.broadcast(df)
        if (df.count() if rows is None else rows) <= MAX_BROADCAST_ROWS
        else df
    )


def lookup(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, prefix: str
) -> DataFrame:
    """Left-join ``right`` with its columns prefixed. Null keys never match; duplicate keys cause fan-out."""
    return left.join(
        prefix_columns(right, prefix),
        named(left_key) == named(prefix + right_key),
        "left",
    )


def semi_join(
    df: DataFrame, key: str, other: DataFrame, other_key: str | None = None
) -> DataFrame:
    """Return rows of ``df`` whose key occurs in ``other``. Only its distinct keys are joined, so it may be far larger."""
    distinct_keys_df = other.select(named(other_key or key).alias("_key")).distinct()
    return df.join(distinct_keys_df, named(key) == F.col("_key")).drop("_key")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_totals(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if no keys are given.

    A window function would move a whole group into one task. This reads ``df`` twice instead, so it should
    be materialized or be the output of a shuffle that Spark can reuse.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return null_safe_join(
            df, df.groupBy(*map(named, keys)).agg(*agg_exprs), keys, "left"
        )
    return (
        df.withColumn("_totals", df.agg(F.struct(*agg_exprs)).scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def find_skewed_keys(
    df: DataFrame,
    key: str,
    num_slices: int | None = None,
    *,
    slice_rows: float | None = None,
    count_by: str | None = None,
) -> DataFrame:
    """Return ``key`` values, including null, with over 1/``num_slices`` of the rows, and their split counts (``_ways``).

    There are fewer than ``num_slices`` such keys, and their split counts sum to less than twice that. They are
    estimated from a sample, which affects only how a join is partitioned, never its result.

    If the table size is not yet known, pass the rows per slice as ``slice_rows`` instead. With ``count_by``, the same
    scan also computes exact row counts by that column; each key must belong to a single ``count_by`` value. A skewed key
    is then returned with its sampled ``_rows``, and all other ``_rows`` are listed under a null key with ``_ways`` = 1.
    """
    counts_df = _sample_key_counts(df, key, count_by)
    if num_slices is None:
        slices_needed = F.col("count") / (slice_rows * KEY_SAMPLE_FRACTION)
    else:
        slices_needed = (
            F.col("count") * num_slices / counts_df.agg(F.sum("count")).scalar()
        )
    splits_df = counts_df.withColumn("_ways", F.ceil(slices_needed).cast("int"))
    is_skewed = F.col("_ways") > 1
    if count_by is None:
        return splits_df.select(named(key), "_ways").where(is_skewed)
    skewed_key = F.when(is_skewed, named(key))
    num_splits = F.greatest("_ways", F.lit(1))
    return splits_df.select(
        named(count_by), skewed_key.alias(key), num_splits.alias("_ways"), "_rows"
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join two large tables on ``key``, salting the skewed keys of ``left`` to spread them across tasks.

    Spark's skew join optimization does not apply when the other side comes directly from an aggregation,
    as a deduplicated table does. The salt hashes ``spread_by`` with the input partition ID, so it also
    splits up identical rows and stays deterministic across task retries.
    """
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    skewed_keys_df = broadcast_if_small(
        materialize(find_skewed_keys(left, key, num_slices)), rows=num_slices
    )
    num_salts = F.coalesce("_ways", F.lit(1))
    row_salt = F.pmod(
        F.xxhash64(named(spread_by), F.spark_partition_id()), num_salts
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_left = (
        null_safe_join(left, skewed_keys_df, [key], "left")
        .withColumn("_salt", row_salt)
        .drop("_ways")
    )
    replicated_right = (
        right.join(skewed_keys_df, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return salted_left.join(replicated_right, [key, "_salt"], "left").drop("_salt")


def _sample_key_counts(df: DataFrame, key: str, count_by: str | None) -> DataFrame:
    """Return each key's sampled ``count``. With ``count_by``, ``_rows`` also counts unsampled rows under a null key."""
    if count_by is None:
        return (
            df.select(named(key))
            .sample(KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(named(key))
            .count()
        )
    return (
        df.withColumn("_drawn", F.rand(seed=0) < KEY_SAMPLE_FRACTION)
        .groupBy(
            named(count_by), "_drawn", F.when(F.col("_drawn"), named(key)).alias(key)
        )
        .agg(F.expr("count(*) AS _rows"))
        .withColumn("count", F.expr("if(_drawn, _rows, NULL)"))
    )
