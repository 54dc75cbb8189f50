"""Streaming jobs. Each produces the same table as its batch equivalent, regardless of how files arrive.

Tickets can be over a year late and duplicates can arrive at any time, so no job uses a watermark,
which would drop rows. The revenue jobs keep one state row per month, or per route and day, regardless
of ticket volume. The deduplication jobs are stateless: each micro-batch is compared with the target
table partitions that could contain its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics import revenue
from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.operators.master import build_flight_master
from skyledger.schemas import CLEAN_SUFFIX, MASTER_TABLE
from skyledger.sources.folder import Folder
from skyledger.streaming.feed import Feed, StreamingTable
from skyledger.streaming.sinks import (
    DeduplicatingAppendSink,
    UpsertSink,
    replace_partitions,
)

ROUTE_DAILY_REVENUE = "route_daily_revenue"
TICKET_IDS_PER_RANGE = 10_000_000


def clean_tickets(
    feed: Feed, processed: Folder, ids_per_range: int = TICKET_IDS_PER_RANGE
) -> StreamingTable:
    """Append each distinct cleaned ticket row to ``tickets_clean`` exactly once.

    The table is partitioned by ``ticket_id`` range, so ``ids_per_range`` must never change for an existing table.
    """
    path = _resolve_owned_path(feed, processed, "tickets" + CLEAN_SUFFIX)
    sink = DeduplicatingAppendSink(path, F.expr(f"ticket_id DIV {ids_per_range:d}"))
    return _start_append_stream(feed, feed.cleaned(processed.spark, "tickets"), sink)


def extend_flight_master(
    feed: Feed,
    processed: Folder,
    routes: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
) -> StreamingTable:
    """Append each distinct flight's master rows exactly once. The three cleaned dimension tables are static."""
    path = _resolve_owned_path(feed, processed, MASTER_TABLE)
    month_key = F.expr("12 * year(departure) + month(departure)")
    sink = DeduplicatingAppendSink(
        path,
        month_key,
        lambda flights: build_flight_master(flights, routes, airplanes, airports),
    )
    return _start_append_stream(feed, feed.cleaned(processed.spark, "flights"), sink)


def monthly_revenue(feed: Feed, output: Folder) -> StreamingTable:
    """Maintain ``revenue_by_month``. Each micro-batch overwrites the month partitions it has tickets for."""
    spark = output.spark
    path = _resolve_owned_path(feed, output, "revenue_by_month")
    monthly_df = revenue.aggregate_by_month(feed.cleaned(spark, "tickets"))

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        replace_partitions(updates_df, path, ["year", "month"])

    query = feed.start(
        spark, monthly_df.writeStream.outputMode("update").foreachBatch(write_batch)
    )
    return StreamingTable(spark, query, path, monthly_df.schema)


def route_daily_revenue(
    feed: Feed, output: Folder, routes: DataFrame
) -> StreamingTable:
    """Maintain ticket count, revenue and average fare per route and departure date, enriched from cleaned routes."""
    spark = output.spark
    path = _resolve_owned_path(feed, output, ROUTE_DAILY_REVENUE)
    keys = ["route_code", "departure_date"]
    partition_col = "departure_year"
    daily_df = aggregate_sales(
        feed.cleaned(spark, "tickets").withColumn(
            "departure_date", F.to_date("departure")
        ),
        *keys,
    )
    upsert = UpsertSink(
        output,
        ROUTE_DAILY_REVENUE,
        keys,
        partition_col,
        staging=Folder(spark, feed.checkpoint),
    )

    def enrich_with_routes(sales_df: DataFrame) -> DataFrame:
        group_cols = ["route_code", "origin", "destination", "departure_date"]
        return reaggregate_sales(
            sales_df.join(routes, "route_code", "left"), *group_cols
        ).select(
            *group_cols,
            "n_tickets",
            "total_revenue",
            "avg_ticket_price",
            F.year("departure_date").alias(partition_col),
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert(enrich_with_routes(updates_df), batch_id)

    query = feed.start(
        spark, daily_df.writeStream.outputMode("update").foreachBatch(write_batch)
    )
    return StreamingTable(
        spark, query, path, enrich_with_routes(daily_df).schema, [partition_col]
    )


def _start_append_stream(
    feed: Feed, rows: DataFrame, sink: DeduplicatingAppendSink
) -> StreamingTable:
    query = feed.start(rows.sparkSession, rows.writeStream.foreachBatch(sink))
    return StreamingTable(rows.sparkSession, query, sink.path, sink.expand(rows).schema)


def _resolve_owned_path(feed: Feed, folder: Folder, name: str) -> str:
    """Return the job's output path. Raise if another job wrote the dataset, since sharing it would lose rows."""
    if folder.is_committed(name) or (
        folder.exists(name) and Folder(folder.spark, feed.checkpoint).is_empty()
    ):
        raise FileExistsError(
            f"{folder.path(name)} was written by another job; give this stream a folder of its own."
        )
    return folder.path(name)
