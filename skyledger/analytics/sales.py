"""Ticket pre-aggregations that can be joined and then re-aggregated.

Tickets are by far the largest table and can be heavily skewed towards one route or booking account.
Reports therefore pre-aggregate tickets by the join key with ``aggregate_sales``, join the much smaller
result, and roll it up with ``reaggregate_sales``. The metrics match those of a ticket-level join, even
with duplicate keys, but each hot key is reduced to one row before the join. Spark prunes any measures
that a report does not select, along with their source columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_money, safe_divide

COUNT_COLUMNS = ("n_tickets", "n_amounts", "n_prices")
AMOUNT_COLUMNS = ("total_revenue", "total_price")


def aggregate_sales(
    tickets: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_tickets``, ``total_revenue``, the averages and any extra aggregates per group.

    ``avg_ticket_value`` is the average amount paid and ``avg_ticket_price`` is the average fare before tax.
    """
    totals = tickets.groupBy(*keys).agg(
        F.expr("count(*) AS n_tickets"),
        F.expr("count(total_amount) AS n_amounts"),
        sum_money("total_amount").alias("total_revenue"),
        *_fare_aggregates(tickets),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return _with_averages(totals)


def reaggregate_sales(
    sales: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Roll up the ``aggregate_sales`` output by coarser keys or by joined columns."""
    totals = sales.groupBy(*keys).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in COUNT_COLUMNS
            if name in sales.columns
        ),
        *(
            sum_money(name).alias(name)
            for name in AMOUNT_COLUMNS
            if name in sales.columns
        ),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return _with_averages(totals)


def _fare_aggregates(tickets: DataFrame) -> list[Column]:
    if "price" not in tickets.columns:
        return []
    return [F.expr("count(price) AS n_prices"), sum_money("price").alias("total_price")]


def _with_averages(totals: DataFrame) -> DataFrame:
    averages = {"avg_ticket_value": safe_divide("total_revenue", "n_amounts")}
    if "total_price" in totals.columns:
        averages["avg_ticket_price"] = safe_divide("total_price", "n_prices")
    return totals.withColumns(averages)
