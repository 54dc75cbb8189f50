"""Passenger segmentation by flight frequency, spend and cabin mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_money
from skyledger.operators.kmeans import assign_clusters
from skyledger.rules import UPPER_CABINS


def passenger_clusters(tickets: DataFrame, k: int = 5) -> DataFrame:
    """Return each passenger's ticket count, spend, upper-cabin share and k-means ``cluster`` (0 to ``k`` - 1).

    Ticket count and spend are log-transformed so that a few very frequent flyers do not dominate the clusters.
    """
    passenger_stats_df = (
        tickets.where("passenger_id IS NOT NULL")
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("n_tickets"),
            sum_money("total_amount").alias("total_spend"),
            (F.count_if(F.col("class").isin(*UPPER_CABINS)) / F.count("*")).alias(
                "upper_cabin_share"
            ),
        )
    )
    features = [
        F.ln("n_tickets"),
        F.expr("log1p(greatest(double(total_spend), 0))"),
        F.col("upper_cabin_share"),
    ]
    return assign_clusters(passenger_stats_df, features, k)
