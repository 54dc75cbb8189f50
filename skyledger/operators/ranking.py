"""Top-N, ranking and subtotal operators that avoid moving a whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.text import named
from skyledger.operators.columns import union_all

# Approximate relative width of a bucket. Values in the same bucket are sorted by a single task.
LOG_BUCKET_WIDTH = 1 / 256


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a deterministic sort order: ``measure`` descending, then tie-breakers ascending with nulls last."""
    return [
        named(measure).desc(),
        *(named(name).asc_nulls_last() for name in tie_breakers),
    ]


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], lowest_first: bool = False
) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``rank`` column. Each task emits only its local top ``n``.

    ``lowest_first`` returns the same rows in reverse order, as needed for a horizontal bar chart.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    ranked = top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )
    return ranked.orderBy(F.desc("rank")) if lowest_first else ranked


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).where(F.col("rank") <= n)


def log_bucket(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket ID. All possible amounts span about 30,000 buckets."""
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) / LOG_BUCKET_WIDTH
    )


def exclusive_running_sum(count_col: str, window: WindowSpec) -> Column:
    """Return the running sum of ``count_col`` over an ordered window, excluding the current row."""
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(count_col)


def add_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global descending rank: 1 plus the number of rows with a higher value, or null for a null value.

    Rows are ranked within each ``log_bucket`` and offset by the row count of all higher buckets,
    so only one count per bucket is moved to a single partition. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_slice", log_bucket(named(value_col)))
    rows_above = exclusive_running_sum("count", Window.orderBy(F.desc("_slice")))
    offsets = (
        bucketed.groupBy("_slice").count().select("_slice", rows_above.alias("_above"))
    )
    rank_in_bucket = F.rank().over(
        Window.partitionBy("_slice").orderBy(named(value_col).desc())
    )
    return (
        bucketed.join(offsets, "_slice", "left")
        .withColumn(rank_col, (F.col("_above") + rank_in_bucket).cast("int"))
        .drop("_slice", "_above")
    )


def aggregate_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over several named grouping sets; keys that a level does not group by are null.

    The ``level`` column distinguishes a subtotal from a group with a null key. A level without keys
    is the grand total, which produces a row even when ``df`` is empty.
    """
    grouping_sets = {
        name: list(level_keys) for name, level_keys in levels.items() if level_keys
    }
    keys = list(
        dict.fromkeys(
            key for level_keys in grouping_sets.values() for key in level_keys
        )
    )
    names_by_id = {
        sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        ): name
        for name, level_keys in grouping_sets.items()
    }
    level = F.create_map(
        *(F.lit(item) for pair in names_by_id.items() for item in pair)
    )[F.grouping_id().cast("int")]
    aggregates = [
        df.groupingSets(list(grouping_sets.values()), *keys).agg(
            level.alias("level"), *measures
        )
    ]
    aggregates += [
        df.agg(F.lit(name).alias("level"), *measures)
        for name in levels
        if name not in grouping_sets
    ]
    result = union_all(aggregates)
    return result.select(
        "level", *(named(name) for name in result.columns if name != "level")
    )
