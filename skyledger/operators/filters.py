"""Dashboard-style filters. Each filter is optional, and active filters are combined with AND."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import named

ALL = "All"
_COLLECTION_TYPES = (list, tuple, set, frozenset)


@dataclass(frozen=True)
class Between:
    """An inclusive range. A bound of None leaves that side unbounded."""

    low: Any = None
    high: Any = None


FilterValue = str | float | date | Collection | Between | None


def is_open(choice: FilterValue) -> bool:
    """Return whether a filter is unset (None, ``All`` or empty) and matches every row. 0 and False count as set."""
    if isinstance(choice, Between):
        return choice.low is None and choice.high is None
    if isinstance(choice, _COLLECTION_TYPES):
        return not choice or ALL in choice
    return choice in (None, "", ALL)


def get_decimal_bounds(choice: FilterValue) -> tuple[Decimal | None, Decimal | None]:
    """Return a filter's lower and upper bounds as decimals. The filter must be unset or a numeric range."""
    if is_open(choice):
        return None, None
    if not isinstance(choice, Between):
        raise ValueError(f"This filter takes a range, not {choice}.")
    return tuple(
        None if bound is None else Decimal(str(bound))
        for bound in (choice.low, choice.high)
    )


def matches_filter(column: Column, choice: FilterValue) -> Column:
    """Build an equality, membership or range predicate, depending on the type of filter value.

    Null matches only an unset filter.
    """
    if is_open(choice):
        return F.lit(True)
    if isinstance(choice, Between):
        conditions = []
        if choice.low is not None:
            conditions.append(column >= choice.low)
        if choice.high is not None:
            conditions.append(column <= choice.high)
        return reduce(and_, conditions)
    if isinstance(choice, _COLLECTION_TYPES):
        return column.isin(list(choice))
    return column == choice


def apply_filters(
    df: DataFrame, filters: Mapping[str, FilterValue], *, ignore_absent: bool = False
) -> DataFrame:
    """Return the rows that match all filters, which are keyed by column name.

    An active filter on a missing column raises an error unless ``ignore_absent`` is set.
    """
    conditions = [
        matches_filter(named(name), choice)
        for name, choice in filters.items()
        if not is_open(choice) and (name in df.columns or not ignore_absent)
    ]
    return df.where(reduce(and_, conditions)) if conditions else df
