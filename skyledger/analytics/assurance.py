"""Revenue assurance: revenue reconciliation and fare realization against list fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import MONEY_TYPE, sum_money, safe_divide
from skyledger.operators.joins import null_safe_join
from skyledger.rules import CABINS
from skyledger.schemas import FLIGHT_KEY


def reconcile_revenue(
    tickets: DataFrame, routes: DataFrame, flights: DataFrame
) -> DataFrame:
    """Reconcile deduplicated ticket revenue with the dashboard's headline revenue, per route code.

    The dashboard total includes duplicate tickets, counts a route code once per matching row in
    ``routes`` (join fan-out), and excludes route codes with no flights.
    """
    sales = (
        tickets.select(F.struct("*").alias("ticket"))
        .groupBy("ticket")
        .count()
        .groupBy("ticket.route_code")
        .agg(
            F.expr("sum(count) AS n_tickets"),
            F.expr("count(*) AS distinct_tickets"),
            sum_money("ticket.total_amount").alias("distinct_revenue"),
            sum_money("(count - 1) * ticket.total_amount").alias("repeated_revenue"),
            sum_money("count * ticket.total_amount").alias("total_revenue"),
        )
    )
    flown_routes = (
        flights.select("route_code")
        .distinct()
        .join(routes.groupBy("route_code").count(), "route_code", "left")
    )
    fanout = F.coalesce("times_shown", F.lit(0))
    factors = {
        "multiplied_revenue": F.greatest(fanout - 1, F.lit(0)),
        "unflown_revenue": (fanout == 0).cast("int"),
        "dashboard_revenue": fanout,
    }
    return (
        sales.join(
            flown_routes.selectExpr("route_code", "coalesce(count, 1) AS times_shown"),
            "route_code",
            "left",
        )
        .withColumns(
            {
                name: (F.col("total_revenue") * factor).cast(MONEY_TYPE)
                for name, factor in factors.items()
            }
        )
        .drop("times_shown")
    )


def fare_realization(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the ratio of paid fares to list fares per route and cabin.

    A ticket is compared only if its price is positive and its flight lists a positive fare for its cabin;
    if there are several, the lowest is used. Flights are aggregated to one row per join key first, so each
    ticket is counted once. The null-safe join lets Spark split a skewed key shared by many tickets.
    """
    min_fare_exprs = (
        F.expr(f"min(if(price_{cabin} > 0, price_{cabin}, NULL)) AS {cabin}")
        for cabin in CABINS
    )
    fares = (
        flights.dropna(subset=list(FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY)
        .agg(*min_fare_exprs)
    )
    cabin_when_clauses = " ".join(f"WHEN '{cabin}' THEN {cabin}" for cabin in CABINS)
    return (
        null_safe_join(tickets, fares, FLIGHT_KEY, "left")
        .withColumn(
            "list_fare",
            F.expr(f"if(price > 0, CASE class {cabin_when_clauses} END, NULL)"),
        )
        .groupBy("route_code", "class")
        .agg(
            F.expr("count(*) AS n_tickets"),
            F.expr("count(list_fare) AS n_compared"),
            F.expr("count_if(price < list_fare) AS n_below_list"),
            sum_money("if(list_fare IS NULL, NULL, price)").alias("paid_fares"),
            sum_money("list_fare").alias("list_fares"),
        )
        .withColumn("realization", safe_divide("paid_fares", "list_fares"))
    )
