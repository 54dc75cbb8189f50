"""Reports on passenger demographics, spend and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import demand, passengers, views
from skyledger.analytics.passengers import PassengerFilters
from skyledger.jobs.outputs import publish_view
from skyledger.models import clusters
from skyledger.plans.airline import AirlineDataset
from skyledger.rules import UPPER_CABINS

UPPER_CABINS_WITHOUT_CARD = PassengerFilters(cabin=UPPER_CABINS, has_vip_card=False)
WORKING_AGE_FROM_EUROPE = PassengerFilters(
    age_group=("18-34", "35-54"), continent="Europe"
)


def revenue_by_passenger_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate revenue, ticket count and spend per passenger by home country."""
    return passengers.aggregate_revenue_by_country(
        *_load_tickets_and_passengers(spark, raw_dir)
    )


def passenger_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each passenger's ticket count, spend, travel period and most flown route, excluding personal details."""
    return passengers.compute_passenger_spend(
        *_load_tickets_and_passengers(spark, raw_dir)
    )


def vip_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare ticket count, revenue and ticket value between VIP card holders and other passengers."""
    return passengers.compute_vip_revenue_share(
        *_load_tickets_and_passengers(spark, raw_dir)
    )


def cabin_preference_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the cabin mix by age group and VIP status."""
    return passengers.compute_cabin_preference(
        *_load_tickets_and_passengers(spark, raw_dir)
    )


def top_passenger_segments(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-value segments, grouped by country, age group and VIP status."""
    return passengers.get_top_segments(*_load_tickets_and_passengers(spark, raw_dir), n)


def passenger_filtered_segments(
    spark: SparkSession,
    raw_dir: str,
    filters: PassengerFilters = UPPER_CABINS_WITHOUT_CARD,
) -> DataFrame:
    """Return all segments matching the passenger view filters. Defaults to upper-cabin buyers without a VIP card."""
    tickets, passengers_df, *lookup_dfs = AirlineDataset(spark, raw_dir).tables(
        "tickets", "passengers", "routes", "airports"
    )
    return filters.on_profiles(
        passengers.aggregate_by_segment(
            filters.on_tickets(tickets, *lookup_dfs), passengers_df
        )
    )


def passenger_view_build(
    spark: SparkSession,
    raw_dir: str,
    filters: PassengerFilters = WORKING_AGE_FROM_EUROPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish all panels of the passenger view for the given filters."""
    dataset = AirlineDataset(spark, raw_dir)
    panels = views.build_passenger_view(
        *dataset.tables("tickets", "passengers", "routes", "airports"), filters
    )
    return publish_view(dataset.views(output_dir), "passenger", panels)


def market_cabin_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each home country's cabin preference index relative to all passengers."""
    return passengers.market_cabin_index(*_load_tickets_and_passengers(spark, raw_dir))


def approx_route_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate distinct passenger counts per route and year, per route, and for the whole network."""
    return demand.approx_route_passengers(
        AirlineDataset(spark, raw_dir).table("tickets")
    )


def passenger_clusters(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """Cluster passengers by flight frequency, spend and cabin mix."""
    return clusters.passenger_clusters(
        AirlineDataset(spark, raw_dir).table("tickets"), k
    )


def _load_tickets_and_passengers(spark: SparkSession, raw_dir: str) -> list[DataFrame]:
    return AirlineDataset(spark, raw_dir).tables("tickets", "passengers")
