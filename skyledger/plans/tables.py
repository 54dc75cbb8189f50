"""Reports that return the cleaned and enriched tables and the two denormalized tables built from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.clean import clean_to_checkpoint
from skyledger.jobs.ticket_passengers import write_ticket_passengers
from skyledger.operators.cleaning import clean_table
from skyledger.operators.enrichment import enrich_passengers
from skyledger.plans.airline import AirlineDataset
from skyledger.rules import AS_OF_DATE
from skyledger.sources.folder import Folder


def tickets_clean(
    spark: SparkSession,
    raw_dir: str,
    drop_repeats: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned tickets, deduplicated by default, and read them back."""
    dataset = AirlineDataset(spark, raw_dir, work_dir)
    return clean_to_checkpoint(
        dataset.raw, dataset.processed, "tickets", drop_repeats=drop_repeats
    )


def flights_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return cleaned flights with departure date parts and scheduled duration."""
    return AirlineDataset(spark, raw_dir).table("flights")


def airplanes_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return cleaned airplanes with seat capacity, cabin flags and model family."""
    return AirlineDataset(spark, raw_dir).table("airplanes")


def routes_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return cleaned routes with distance band, flight hours, average speed and a parent route flag."""
    return AirlineDataset(spark, raw_dir).table("routes")


def airports_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return cleaned airports with a display label, a coordinates flag and a tax band."""
    return AirlineDataset(spark, raw_dir).table("airports")


def passengers_enrich(
    spark: SparkSession, raw_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return cleaned passengers with age, age group and VIP status. The result contains PII."""
    return enrich_passengers(
        clean_table("passengers", Folder(spark, raw_dir).read("passengers")), as_of
    )


def flight_master_build(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the master table of flights joined to their route, aircraft and both airports, and read it back."""
    return AirlineDataset(spark, raw_dir, work_dir).stored_master()


def ticket_passenger_table(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all tickets enriched with the passenger's country, gender, age group and VIP status."""
    dataset = AirlineDataset(spark, raw_dir, work_dir)
    return write_ticket_passengers(
        *dataset.tables("tickets", "passengers"), dataset.processed
    )
