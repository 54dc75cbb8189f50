"""Test both exact quantile algorithms against a sort-based reference implementation."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators.quantiles import MEDIAN, group_quantiles, series_quantiles

FRACTIONS = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1}
RNG = random.Random(4)
SERIES = {
    "double": [
        [RNG.lognormvariate(5, 4) * RNG.choice((1, 1, -1)) for _ in range(2000)],
        [3.5] * 700 + [RNG.random() * 9 for _ in range(1400)],
        [1 + step * 2**-52 for step in range(300)],
        [
            -math.inf,
            -1.7e308,
            -0.0,
            0.0,
            5e-324,
            1e-323,
            2e-323,
            1.7e308,
            math.inf,
            math.inf,
        ],
        [42.0],
    ],
    "bigint": [
        [7 * 10**12 + 3 * step for step in range(3000)],
        [2**63 - 1 - step for step in range(12)],
    ],
    "decimal(18,2)": [
        [Decimal(RNG.randrange(-500, 90_000)) / 100 for _ in range(1500)]
        + [Decimal(10**15)]
    ],
}


def get_quantile_bounds(values, fraction):
    position = (len(values) - 1) * Decimal(str(fraction))
    return (
        sorted(values)[math.floor(position)],
        sorted(values)[math.ceil(position)],
        position % 1,
    )


def expected_quantile_bounds(data_type):
    return {
        series: [
            get_quantile_bounds(values, fraction) for fraction in FRACTIONS.values()
        ]
        for series, values in enumerate(SERIES[data_type])
    }


def collect_quantile_bounds(df):
    return {
        row.series: [tuple(row[name]) for name in FRACTIONS] for row in df.collect()
    }


def create_series_df(table, data_type):
    rows = [
        (series, value)
        for series, values in enumerate(SERIES[data_type])
        for value in (*values, None)
    ]
    return table(f"series int, value {data_type}", *rows)


def compute_series_stats(df):
    return df.groupBy("series").agg(
        *map(F.expr, ("count(value) AS n", "min(value) AS min", "max(value) AS max"))
    )


@pytest.mark.parametrize("bins", [16, 16_384])
@pytest.mark.parametrize("kind", SERIES)
def test_series_quantiles_match_sorted_reference(table, kind, bins):
    df = create_series_df(table, kind)
    assert collect_quantile_bounds(
        series_quantiles(compute_series_stats(df), lambda _: df, FRACTIONS, bins)
    ) == expected_quantile_bounds(kind)


@pytest.mark.parametrize("kind", SERIES)
def test_group_quantiles_match_sorted_reference(table, kind):
    counts = (
        create_series_df(table, kind)
        .where("value IS NOT NULL")
        .groupBy("series", "value")
        .count()
    )
    assert collect_quantile_bounds(
        group_quantiles(counts, ["series"], "value", FRACTIONS)
    ) == expected_quantile_bounds(kind)


def test_resolved_and_empty_series_are_not_rescanned(table):
    df = table(
        "series int, value int",
        (0, None),
        (1, 5),
        (1, 5),
        *[(2, value) for value in range(9)],
    )
    requested_series = []
    medians = series_quantiles(
        compute_series_stats(df),
        lambda series_ids: requested_series.append(series_ids) or df,
        MEDIAN,
    )
    assert requested_series == [{2}]
    assert dict(medians.select("series", "median.lower").collect()) == {
        0: None,
        1: 5,
        2: 4,
    }


def test_raises_when_data_changes_between_passes(table):
    df = table("series int, value int", *[(0, value) for value in range(9)])
    with pytest.raises(RuntimeError, match="changed"):
        series_quantiles(
            compute_series_stats(df), lambda _: df.where("value != 3"), MEDIAN
        )
