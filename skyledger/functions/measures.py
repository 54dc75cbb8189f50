"""Aggregates and ratios with the null-handling and rounding rules shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"

# Total tax on a ticket; null if either tax is null.
TICKET_TAX_SQL = "(airport_tax + local_tax)"


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(amount: str) -> Column:
    """Return the ``total`` of a column or SQL expression as a decimal, so it does not depend on partitioning."""
    return F.expr(f"cast(coalesce(sum({amount}), 0) AS {MONEY_TYPE})")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide counts or amounts as doubles; return null when the divisor is 0 or null.

    Both operands are scaled to whole cents first. Those are exact as doubles, so equal fractions
    give equal results and tie in a ranking, which 0.30 / 3 and 0.10 / 1 otherwise would not.
    """
    return F.try_divide(_to_cents(dividend), _to_cents(divisor))


def divide_if_positive(dividend: Column | str, divisor: str) -> Column:
    """Like ``safe_divide``, but also return null for a negative divisor, such as an invalid distance."""
    return F.when(F.col(divisor) > 0, safe_divide(dividend, divisor))


def _to_cents(value: Column | str) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return (column * F.expr("100BD")).cast("double")
