"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` and ``median`` buffer all distinct values of a group in one task, which fails
for high-cardinality columns such as IDs. Both implementations here avoid that. Use
``series_quantiles`` for a few large series, such as the columns of a table; it never shuffles their
values. Use ``group_quantiles`` for any number of groups with repeated values, such as amounts.

Both return one struct per quantile, to be resolved with ``interpolate_quantile`` or ``nearest``.
``lower`` and ``upper`` are the values on either side of position probability * (n - 1), and
``between`` is the fractional part of that position.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.functions.text import named
from skyledger.operators.joins import null_safe_join
from skyledger.operators.ranking import log_bucket, exclusive_running_sum

# Approximate number of bins per histogram. Intervals with at most BINS rows use NARROW_BINS
# instead, so that each value gets its own bin; empty bins are never materialized.
BINS = 16_384
NARROW_BINS = 2**50

MEDIAN = {"median": 0.5}

Number = int | float | Decimal
CellsProvider = Callable[[set[int]], DataFrame]


def interpolate_quantile(quantile: str) -> Column:
    """Linearly interpolate between the quantile's lower and upper values. Exact for decimals."""
    lower = f"{quantile}.lower"
    upper = f"{quantile}.upper"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {quantile}.between)"
    )


def nearest(quantile: str) -> Column:
    """Return the value nearest to the quantile's position, choosing the upper value on a tie."""
    return F.expr(f"if({quantile}.between < 0.5, {quantile}.lower, {quantile}.upper)")


def group_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group from a materialized ``count`` of each distinct non-null value.

    Values are assigned to narrow logarithmic buckets. Cumulative bucket counts identify the buckets
    that contain a target rank, and only those are sorted. Returns one row per group.
    """
    group_cols = [named(key) for key in keys]
    positions = {
        name: (F.col("n") - 1) * F.lit(Decimal(str(prob)))
        for name, prob in probabilities.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    def contains_rank(rank: Column) -> Column:
        return (rank >= F.col("before")) & (rank < F.expr("before + count"))

    def build_bounds(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(position)), named(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return F.struct(
            lower.alias("lower"), upper.alias("upper"), (position % 1).alias("between")
        )

    bucketed = counts.withColumn("_slice", log_bucket(named(value_col)))
    group_window = Window.partitionBy(*group_cols)
    bucket_window = Window.partitionBy(*group_cols, "_slice")
    target_buckets = (
        bucketed.groupBy(*group_cols, "_slice")
        .agg(F.expr("sum(count) AS count"))
        .withColumn(
            "before", exclusive_running_sum("count", group_window.orderBy("_slice"))
        )
        .withColumn("n", F.sum("count").over(group_window))
        .where(F.exists(F.array(*ranks), contains_rank))
        .drop("count")
    )
    return (
        null_safe_join(bucketed, target_buckets, [*keys, "_slice"])
        .withColumn(
            "before",
            F.col("before")
            + exclusive_running_sum("count", bucket_window.orderBy(named(value_col))),
        )
        .groupBy(*group_cols, "n")
        .agg(
            *(
                build_bounds(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def series_quantiles(
    series_stats: DataFrame,
    get_cells: CellsProvider,
    probabilities: Mapping[str, float],
    bins: int = BINS,
) -> DataFrame:
    """Add exact quantile columns to ``series_stats``, a small DataFrame with one row per series.

    Each row holds the integer ``series`` ID, the value count ``n``, and the ``min`` and ``max``.
    ``get_cells`` returns the (``series``, ``value``) rows for the requested IDs; values must not be NaN.

    Each pass builds a histogram over every interval known to contain a target rank, then narrows the
    interval to the bin containing that rank, until a single value remains. Amounts usually converge
    in two passes, and trillions of distinct IDs in three or four.
    """
    summary = series_stats.toArrow()
    full_ranges = [
        _Interval(row["series"], 0, row["n"], row["min"], row["max"])
        for row in summary.to_pylist()
    ]
    positions = {
        (full_range, name): (full_range.size - 1) * Decimal(str(prob))
        for full_range in full_ranges
        if full_range.size
        for name, prob in probabilities.items()
    }
    targets = {
        (full_range, round_fn(pos))
        for (full_range, _), pos in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    values = _find_values_at_ranks(targets, get_cells, bins)

    def get_bounds(full_range: _Interval, name: str) -> tuple | None:
        pos = positions.get((full_range, name))
        return (
            None
            if pos is None
            else (
                values[full_range, math.floor(pos)],
                values[full_range, math.ceil(pos)],
                round(pos % 1, 6),
            )
        )

    sql_type = series_stats.schema["min"].dataType.simpleString()
    arrow_type = summary["min"].type
    spark_struct = StructType.fromDDL(
        f"lower {sql_type}, upper {sql_type}, between decimal(7,6)"
    )
    arrow_struct = pa.struct(
        [("lower", arrow_type), ("upper", arrow_type), ("between", pa.decimal128(7, 6))]
    )
    for name in probabilities:
        summary = summary.append_column(
            name,
            pa.array(
                [get_bounds(full_range, name) for full_range in full_ranges],
                arrow_struct,
            ),
        )
    schema = StructType(
        [
            *series_stats.schema,
            *(StructField(name, spark_struct) for name in probabilities),
        ]
    )
    return series_stats.sparkSession.createDataFrame(summary.combine_chunks(), schema)


class _Interval(NamedTuple):
    """A closed range [``low``, ``high``] of a series, with ``size`` values inside it and ``before`` below it."""

    series: int
    before: int
    size: int
    low: Number
    high: Number

    def scale(self, bins: int) -> tuple[float, float]:
        """Return the bin start and width, computed on halved values so that subtraction cannot overflow.

        If the interval cannot be subdivided in double precision, all values between its endpoints
        share one bin.
        """
        start = float(self.low) / 2
        width = (float(self.high) / 2 - start) / (
            bins if self.size > bins else NARROW_BINS
        )
        return (start, width) if 0 < width < math.inf else (0.0, math.inf)

    def narrowed(self, histogram: pa.Table, rank: int) -> "_Interval":
        """Return the bin of this interval's sorted histogram that contains ``rank``, as a new interval."""
        cumulative_counts = self.before + np.cumsum(histogram["size"].to_numpy())
        if (
            not len(cumulative_counts)
            or cumulative_counts[-1] != self.before + self.size
        ):
            raise RuntimeError("The data changed between two passes over it.")
        bin_idx = int(np.searchsorted(cumulative_counts, rank, side="right"))
        size, low, high = (
            histogram[name][bin_idx].as_py() for name in ("size", "low", "high")
        )
        return _Interval(
            self.series, int(cumulative_counts[bin_idx]) - size, size, low, high
        )


def _find_values_at_ranks(
    targets: set[tuple[_Interval, int]], get_cells: CellsProvider, bins: int
) -> dict[tuple[_Interval, int], Number]:
    """Return the value for each target, given as a series' full range and a zero-based rank."""
    search_intervals = {(full_range, rank): full_range for full_range, rank in targets}
    while unresolved := sorted(
        {
            interval
            for interval in search_intervals.values()
            if interval.low < interval.high
        }
    ):
        histograms = _compute_histograms(
            get_cells({interval.series for interval in unresolved}), unresolved, bins
        )
        for (full_range, rank), interval in search_intervals.items():
            if interval in histograms:
                search_intervals[full_range, rank] = interval.narrowed(
                    histograms[interval], rank
                )
    return {key: interval.low for key, interval in search_intervals.items()}


def _compute_histograms(
    cells: DataFrame, intervals: Sequence[_Interval], bins: int
) -> dict[_Interval, pa.Table]:
    """Compute the non-empty bins of every interval in a single scan, in ascending order.

    Bounds are looked up in array literals, which is several times faster than a join and lets Spark
    reuse its generated code across passes. Each endpoint of an interval gets its own bin, which
    guarantees that every pass narrows the interval.
    """
    sql_type = cells.schema["value"].dataType.simpleString()
    lows = _array_literal_sql((interval.low for interval in intervals), sql_type)
    highs = _array_literal_sql((interval.high for interval in intervals), sql_type)
    starts, widths = (
        _array_literal_sql(values, "double")
        for values in zip(*(interval.scale(bins) for interval in intervals))
    )
    indices_by_series = [
        [idx for idx, interval in enumerate(intervals) if interval.series == series]
        for series in range(intervals[-1].series + 1)
    ]
    index_exprs = [
        f"get({_array_literal_sql(indices, 'int')}, series)"
        for indices in zip_longest(*indices_by_series)
    ]
    when_clauses = " ".join(
        f"WHEN value >= {lows}[{idx}] AND value <= {highs}[{idx}] THEN {idx}"
        for idx in index_exprs
    )
    bin_sql = f"""
        CASE value WHEN {lows}[number] THEN -1 WHEN {highs}[number] THEN {2 * NARROW_BINS}
        ELSE floor((double(value) / 2 - {starts}[number]) / {widths}[number]) END AS bin
    """
    bin_stats = (
        cells.selectExpr(f"CASE {when_clauses} END AS number", "value")
        .where("number IS NOT NULL")
        .groupBy("number", F.expr(bin_sql))
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("bin")
    )
    return {
        interval: bin_stats.filter(pc.equal(bin_stats["number"], idx))
        for idx, interval in enumerate(intervals)
    }


def _array_literal_sql(values: Iterable[Number | None], element_type: str) -> str:
    elements = ", ".join("NULL" if value is None else f"'{value}'" for value in values)
    return f"cast(array({elements}) AS array<{element_type}>)"
