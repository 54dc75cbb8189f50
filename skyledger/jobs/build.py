"""Build the dashboard data, or resume a build from the results of an earlier run."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from skyledger.analytics import fleet, revenue, traffic
from skyledger.jobs.clean import load_checkpoints
from skyledger.jobs.outputs import publish_all
from skyledger.operators.cleaning import clean_table
from skyledger.operators.enrichment import enrich_routes, enrich_tables
from skyledger.operators.integrity import check_master_joins
from skyledger.operators.master import join_master
from skyledger.rules import AS_OF_DATE
from skyledger.schemas import (
    CLEAN_SUFFIX,
    MASTER_TABLE,
    MASTER_INPUTS,
    OUTPUT_COLUMNS,
    RAW_TABLES,
)
from skyledger.session import run_concurrently
from skyledger.sources.folder import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The datasets written by a build, read back from storage, and its validation results."""

    processed: dict[str, DataFrame]
    outputs: dict[str, DataFrame]
    join_checks: list[Row]
    missing_outputs: list[str]


def build_dashboard_data(
    raw: Folder,
    processed: Folder,
    output: Folder,
    as_of: date = AS_OF_DATE,
    *,
    strict: bool = False,
) -> BuildResult:
    """Write five clean checkpoints, the flight master and the seven outputs, overwriting existing ones.

    All six raw tables are opened before anything is overwritten. Tickets, by far the largest table, are
    read once and never stored or shuffled; that scan runs concurrently with the work on the other tables.
    Join fan-out logs a warning; with ``strict`` it fails the build before anything is written.
    """
    tables = raw.load(RAW_TABLES).done
    tickets = clean_table("tickets", tables.pop("tickets"), drop_repeats=False)
    cleaned = {table: clean_table(table, df) for table, df in tables.items()}
    if strict:
        checks = _run_join_checks(cleaned, join_master(cleaned))
        if fan_out_joins := [
            check["join"] for check in checks if not check.row_count_ok
        ]:
            raise ValueError(
                f"Repeated keys would multiply the rows of: {', '.join(fan_out_joins)}."
            )

    def write_checkpoints(names: Iterable[str]) -> dict[str, DataFrame]:
        return processed.write_all(
            {table + CLEAN_SUFFIX: cleaned[table] for table in names}
        )

    def run_flight_pipeline() -> (
        tuple[dict[str, DataFrame], dict[str, DataFrame], list[Row]]
    ):
        checkpoints = write_checkpoints(MASTER_INPUTS)
        enriched = enrich_tables(checkpoints, as_of)
        master = processed.write(MASTER_TABLE, join_master(enriched))
        outputs, checks = run_concurrently(
            raw.spark,
            lambda: publish_all(output, build_flight_outputs(master, as_of)),
            lambda: _run_join_checks(enriched, master),
        )
        return {**checkpoints, MASTER_TABLE: master}, outputs, checks

    def run_revenue_pipeline() -> dict[str, DataFrame]:
        return publish_all(
            output,
            revenue.build_revenue_outputs(tickets, enrich_routes(cleaned["routes"])),
        )

    (flight_tables, outputs, checks), revenue_outputs, other_tables = run_concurrently(
        raw.spark,
        run_flight_pipeline,
        run_revenue_pipeline,
        lambda: write_checkpoints(cleaned.keys() - MASTER_INPUTS),
    )
    if missing := output.missing(OUTPUT_COLUMNS):
        log.warning("The build ended without these outputs: %s", ", ".join(missing))
    return BuildResult(
        {**flight_tables, **other_tables},
        {**outputs, **revenue_outputs},
        checks,
        missing,
    )


def resume_from_checkpoints(
    processed: Folder, as_of: date = AS_OF_DATE
) -> dict[str, DataFrame]:
    """Rebuild the flight master using only the stored checkpoints, and return the enriched tables by name."""
    enriched = enrich_tables(load_checkpoints(processed), as_of)
    processed.write(MASTER_TABLE, join_master(enriched))
    return enriched


def refresh_flight_outputs(
    processed: Folder, output: Folder, as_of: date = AS_OF_DATE
) -> dict[str, DataFrame]:
    """Rewrite the four route and fleet outputs using only the stored flight master."""
    return publish_all(
        output, build_flight_outputs(processed.read(MASTER_TABLE), as_of)
    )


def build_flight_outputs(
    master: DataFrame, as_of: date = AS_OF_DATE
) -> dict[str, DataFrame]:
    """Return the four outputs derived from the flight master, keyed by name."""
    return {
        "flights_by_route": traffic.aggregate_flights_by_route(master),
        "flights_by_continent": traffic.flights_by_continent(master),
        "fleet_usage": fleet.compute_fleet_usage(master),
        "fleet_maintenance": fleet.compute_maintenance_status(master, as_of.year),
    }


def _run_join_checks(tables: Mapping[str, DataFrame], master: DataFrame) -> list[Row]:
    """Run the five join checks, logging a warning for each join that changed the row count."""
    checks = check_master_joins(
        *(tables[name] for name in MASTER_INPUTS), master
    ).collect()
    for check in checks:
        if not check.row_count_ok:
            log.warning(
                "Join '%s' turns %d rows into %d.",
                check["join"],
                check.left_rows,
                check.joined_rows,
            )
    return checks
