"""Tests for the JDBC source using Spark's bundled Derby, which runs in memory and needs no server or port."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.audit import build_inventory
from skyledger.jobs.extract import export_table, extract
from skyledger.operators.columns import standardize_column_names
from skyledger.sources.catalog import list_user_objects
from skyledger.sources.database import DatabaseSource, credentials_from_environment
from tests.comparison import (
    collect_row_counts,
    get_query_plan,
    collect_rows,
    collect_values,
)

JDBC_URL = "jdbc:derby:memory:airline;create=true"
CATALOG_QUERY = "SELECT schemaname, tablename, tabletype FROM sys.systables JOIN sys.sysschemas USING (schemaid)"
CONTEXT_QUERY = "SELECT 'airline' AS a, CURRENT SCHEMA AS b, CURRENT_USER AS c FROM sysibm.sysdummy1"
EXPECTED_TABLES = ("BOOKINGS", 'Crew "B"', "FLIGHTS", "PASSENGERS", "TICKETS")


@pytest.fixture(scope="module")
def stored(table):
    departures = [
        f"2024-{month:02}-{day:02} 10:00:00"
        for month in range(1, 13)
        for day in range(1, 6)
    ]
    departures += ["", " 2024-03-01 10:00:00", "soon", "abcd-ef", "01/02/2024"]
    ticket_rows = [(n, Decimal(n) / 4) for n in range(100)]
    crew_rows = [(n, datetime(2024, n, 1)) for n in (1, 6, 12)]
    tables = {
        "TICKETS": table(
            "TICKET_ID bigint, PAID decimal(18,2)", *ticket_rows, (None, None)
        ),
        "FLIGHTS": table("LEG int, DEPARTURE string", *enumerate(departures)),
        "BOOKINGS": table("NUMBER bigint", *range(400), 7 * 10**12, None),
        "PASSENGERS": table("ID bigint, BORN date"),
        '"Crew ""B"""': table("`Staff No` int, `Seen At` timestamp_ntz", *crew_rows),
    }
    for name, df in tables.items():
        write_options = (
            {"createTableColumnTypes": "DEPARTURE VARCHAR(30)"}
            if name == "FLIGHTS"
            else {}
        )
        df.coalesce(1).write.options(**write_options).jdbc(JDBC_URL, f"OPS.{name}")
    # Spark cannot write null to a Derby VARCHAR column, so append this row without the column.
    null_departure_df = table("LEG int", -1)
    null_departure_df.write.jdbc(JDBC_URL, "OPS.FLIGHTS", mode="append")
    return {
        **tables,
        "FLIGHTS": tables["FLIGHTS"].unionByName(
            null_departure_df, allowMissingColumns=True
        ),
    }


@pytest.fixture
def database(spark, stored):
    queries = {"catalog_query": CATALOG_QUERY, "context_query": CONTEXT_QUERY}
    return DatabaseSource(spark, JDBC_URL, "ops", options={}, connections=4, **queries)


@pytest.mark.parametrize("name", ["TICKETS", "FLIGHTS"])
def test_partitioned_read_is_balanced_and_returns_all_rows(database, stored, name):
    df = database.table(name.lower())
    partition_sizes = collect_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
    assert collect_row_counts(df) == collect_row_counts(stored[name])


def test_partitions_are_balanced_despite_outlier_id_and_batched_by_connection_limit(
    database, stored, folder
):
    database.split_columns, database.rows_per_task = {"bookings": "number"}, 40
    sizes_by_batch = [
        collect_values(batch_df.groupBy(F.spark_partition_id()).count(), "count")
        for batch_df in database.parts("bookings")
    ]
    assert [len(sizes) for sizes in sizes_by_batch] == [4, 4, 3]
    assert all(25 <= size <= 50 for sizes in sizes_by_batch for size in sizes)
    assert collect_row_counts(
        extract(database, folder("raw"), ["bookings"]).copied["bookings"]
    ) == collect_row_counts(stored["BOOKINGS"])
    assert folder("raw").is_committed("bookings")


def test_table_with_quoted_name_can_be_partitioned_by_timestamp(database):
    database.split_columns = {'crew "b"': "seen at"}
    df = database.table('Crew "B"').select("`Staff No`", F.spark_partition_id())
    assert collect_rows(df) == [(1, 0), (6, 1), (12, 2)]


def test_extract_preserves_rows_and_empty_table_schema(database, stored, folder):
    copied = extract(database, folder("raw"), ["tickets", "PASSENGERS"]).copied
    assert collect_row_counts(copied["tickets"]) == collect_row_counts(
        stored["TICKETS"]
    )
    assert folder("raw").read("passengers").dtypes == [
        ("id", "bigint"),
        ("born", "date"),
    ]


def test_export_uses_column_pruning_and_predicate_pushdown(database, folder):
    plan = get_query_plan(
        standardize_column_names(database.table("tickets"))
        .where("paid >= 24.5")
        .select("ticket_id")
    )
    assert (
        "*GreaterThanOrEqual(PAID,24.50)" in plan
        and "ReadSchema: struct<TICKET_ID:bigint>" in plan
    )
    exported_df = export_table(
        database,
        "tickets",
        folder("export"),
        columns=["TICKET ID"],
        where="paid >= 24.5",
    )
    assert collect_row_counts(exported_df) == {(98,): 1, (99,): 1}


def test_database_supports_counts_previews_queries_and_catalog_listing(
    database, caplog
):
    assert database.count_rows("tickets") == 101
    assert database.preview("tickets", 3).count() == 3
    assert collect_rows(
        database.query(
            "SELECT max(ticket_id) FROM tickets WHERE paid < :limit", {"limit": 1}
        )
    ) == [(3,)]
    with caplog.at_level("INFO", logger="skyledger"):
        catalog_df = list_user_objects(database)
    assert "server airline, schema APP, as user APP" in caplog.text
    assert collect_rows(catalog_df) == [
        ("OPS", name, "T", 5) for name in EXPECTED_TABLES
    ]


def test_every_catalog_table_can_be_counted_and_queried(database):
    query = "SELECT count(*) FROM each_table WHERE `staff no` > :least"
    inventory_df = build_inventory(database, query, {"least": 1}, needs=["staff no"])
    expected = zip(EXPECTED_TABLES, (402, 3, 66, 0, 101), (None, 2, None, None, None))
    assert collect_rows(inventory_df, "table_name", "rows", "matching_rows") == [
        *expected
    ]
    assert collect_rows(
        database.query('SELECT max(`Staff No`) FROM `OPS.Crew "B"`')
    ) == [(12,)]


def test_credentials_are_read_from_environment_and_hidden_from_repr(spark):
    # These are dummy credentials for the test.
    options = credentials_from_environment(
        {"SKYLEDGER_DB_USER": "analyst", "SKYLEDGER_DB_PASSWORD": "made-up"}
    )
    assert options == {"user": "analyst", "password": "made-up"}
    assert "made-up" not in repr(DatabaseSource(spark, JDBC_URL, options=options))
