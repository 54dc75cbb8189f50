"""Airline analytics on Spark: extract, clean, build, serve and report.

Folders may be local paths or any URI that Spark can read. A command exits with 1 when it is
refused or when its check finds a fault.
"""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.dashboard import DashboardFilters
from skyledger.jobs import audit, build, clean, extract, inspection, outputs
from skyledger.jobs.serve import PreparedData
from skyledger.operators.enrichment import select_business_columns
from skyledger.operators.filters import ALL, Between
from skyledger.plans.registry import REPORTS
from skyledger.rules import AS_OF_DATE
from skyledger.schemas import CLEAN_SUFFIX, RAW_TABLES
from skyledger.session import build_session
from skyledger.sources.catalog import list_user_objects
from skyledger.sources.database import (
    DB2_CATALOG_QUERY,
    PASSWORD_ENV_VAR,
    USER_ENV_VAR,
    DatabaseSource,
)
from skyledger.sources.folder import Folder
from skyledger.sources.source import FileSource, Source
from skyledger.streaming import jobs as streams
from skyledger.streaming.feed import Feed

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
# A command returns True if it found a fault.
Command = Callable[[SparkSession, Arguments], bool | None]

FOLDERS = {
    "raw": "the folder of raw tables",
    "processed": "the folder of clean checkpoints and the flight master",
    "output": "the folder of dashboard outputs",
    "to": "the folder to write to",
    "arrivals": "the folder in which files arrive",
    "checkpoint": "the job's own folder for its progress; the same one resumes it",
}

# Each streaming job, and the clean checkpoints that it looks rows up in.
STREAMS = {
    "tickets": (streams.clean_tickets, ()),
    "monthly-revenue": (streams.monthly_revenue, ()),
    "route-daily-revenue": (streams.route_daily_revenue, ("routes",)),
    "flight-master": (
        streams.extend_flight_master,
        ("routes", "airplanes", "airports"),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, on the given session or a new one, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return int(
            bool(
                arguments.run(
                    spark or build_session(arguments.master, dict(arguments.conf)),
                    arguments,
                )
            )
        )
    except (OSError, LookupError, ValueError) as refusal:
        log.error("%s", refusal)
        return 1


def _catalog(spark: SparkSession, arguments: Arguments) -> None:
    """List the user tables and views of the source."""
    _output_results(
        spark, arguments, {"catalog": list_user_objects(_open_source(spark, arguments))}
    )


def _inventory(spark: SparkSession, arguments: Arguments) -> None:
    """Size every user table of the source, and optionally ask each one the same question."""
    findings = audit.build_inventory(
        _open_source(spark, arguments),
        arguments.question,
        dict(arguments.set),
        arguments.needs,
    )
    _output_results(spark, arguments, {"inventory": findings})


def _preview(spark: SparkSession, arguments: Arguments) -> None:
    """Show the size, schema and first rows of a source table."""
    source = _open_source(spark, arguments)
    print(f"{arguments.table}: {source.count_rows(arguments.table):,} rows")
    rows = source.preview(arguments.table, arguments.rows)
    rows.printSchema()
    _output_results(spark, arguments, {"preview": rows})


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run Spark SQL over any tables that the source lists; :name in the text is a parameter."""
    _output_results(
        spark,
        arguments,
        {
            "query": _open_source(spark, arguments).query(
                arguments.text, dict(arguments.set)
            )
        },
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Store chosen columns and rows of a source table under standard column names."""
    chosen = {
        "columns": arguments.columns,
        "where": arguments.where,
        "name": arguments.name,
    }
    extract.export_table(
        _open_source(spark, arguments),
        arguments.table,
        Folder(spark, arguments.to),
        **chosen,
    )


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the source tables that the raw folder does not yet hold in full."""
    extract.extract(
        _open_source(spark, arguments),
        Folder(spark, arguments.raw),
        arguments.tables,
        again=arguments.again,
    )


def _check_raw(spark: SparkSession, arguments: Arguments) -> bool:
    """Tell for each raw table whether it is readable, missing or must be pulled again."""
    return _has_failures(inspection.check_raw_files(Folder(spark, arguments.raw)))


def _verify(spark: SparkSession, arguments: Arguments) -> bool:
    """Compare the raw tables with the source, row for row."""
    findings = audit.verify_extract(
        _open_source(spark, arguments), Folder(spark, arguments.raw), arguments.tables
    )
    return _has_failures(findings, sound="equal")


def _clean(spark: SparkSession, arguments: Arguments) -> bool:
    """Clean every table of the raw folder into a checkpoint."""
    outcome = clean.clean_folder(
        Folder(spark, arguments.raw),
        Folder(spark, arguments.processed),
        exclude=arguments.exclude,
        drop_repeats=not arguments.keep_repeats,
        skip_unreadable=arguments.skip_unreadable,
    )
    return bool(outcome.skipped)


def _build(spark: SparkSession, arguments: Arguments) -> bool:
    """Write the clean checkpoints, the flight master and the seven dashboard outputs."""
    folders = (
        Folder(spark, root)
        for root in (arguments.raw, arguments.processed, arguments.output)
    )
    return bool(
        build.build_dashboard_data(
            *folders, arguments.as_of, strict=arguments.strict
        ).missing_outputs
    )


def _resume(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the flight master from the clean checkpoints, and show a few rows of what enrichment adds."""
    for table, df in build.resume_from_checkpoints(
        Folder(spark, arguments.processed), arguments.as_of
    ).items():
        if (added := select_business_columns(table, df)).columns:
            print(table)
            added.show(5, truncate=False)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the four route and fleet outputs from the stored flight master."""
    build.refresh_flight_outputs(
        Folder(spark, arguments.processed),
        Folder(spark, arguments.output),
        arguments.as_of,
    )


def _check_outputs(spark: SparkSession, arguments: Arguments) -> bool:
    """Tell for each dashboard output whether it is there and has its columns."""
    return _has_failures(outputs.check_outputs(Folder(spark, arguments.output)))


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Serve the dashboard's panels for one choice of filters from the prepared data."""
    prepared = PreparedData.open(
        Folder(spark, arguments.processed), Folder(spark, arguments.output)
    ).condensed()
    filters = DashboardFilters(
        arguments.continent, arguments.distance_band, arguments.model_family
    )
    panels = prepared.page(
        filters, arguments.top, arguments.as_of, arguments.lowest_first
    )
    if unknown := [name for name in arguments.panels if name not in panels]:
        raise ValueError(
            f"There is no panel {', '.join(unknown)}; the panels are: {', '.join(panels)}."
        )
    if filters.view(prepared.master).isEmpty():
        log.warning("No flight passes these filters.")
    _output_results(
        spark, arguments, {name: panels[name] for name in arguments.panels or panels}
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a stored table current as ticket or flight files arrive."""
    start, lookups = STREAMS[arguments.job]
    if lookups and not arguments.processed:
        raise ValueError(
            f"This job needs --processed, with the checkpoints of: {', '.join(lookups)}."
        )
    static = [
        Folder(spark, arguments.processed).read(table + CLEAN_SUFFIX)
        for table in lookups
    ]
    feed = Feed(
        **{field.name: getattr(arguments, field.name) for field in fields(Feed)}
    )
    start(feed, Folder(spark, arguments.to), *static).query.awaitTermination()


def _view(spark: SparkSession, arguments: Arguments) -> None:
    """Store every panel of the revenue, tax or passenger view for one choice of filters."""
    chosen = {
        **dict(arguments.set),
        "filters": dict(arguments.filter),
        "output_dir": arguments.to,
    }
    _run_report(spark, f"{arguments.name}_view_build", arguments.raw, chosen)


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the ready-made reports on the raw tables."""
    chosen = dict(arguments.set) | (
        {"filters": dict(arguments.filter)} if arguments.filter else {}
    )
    _output_results(
        spark,
        arguments,
        {arguments.name: _run_report(spark, arguments.name, arguments.raw, chosen)},
    )


def _run_report(
    spark: SparkSession, name: str, raw_dir: str, chosen: dict[str, Any]
) -> DataFrame:
    """Call a report. A dictionary stands for the filters or limits that the parameter takes, with just those set."""
    offered = dict(list(inspect.signature(REPORTS[name]).parameters.items())[2:])
    _reject_unknown_names(name, "parameter", chosen, list(offered))
    for parameter, value in chosen.items():
        if is_dataclass(usual := offered[parameter].default):
            if not isinstance(value, dict):
                raise ValueError(f"{parameter} takes a dictionary, not {value}.")
            _reject_unknown_names(
                name,
                parameter.removesuffix("s"),
                value,
                [field.name for field in fields(usual)],
            )
            chosen[parameter] = type(usual)(**value)
    return REPORTS[name](spark, raw_dir, **chosen)


def _reject_unknown_names(
    report: str, kind: str, chosen: Mapping[str, Any], offered: Sequence[str]
) -> None:
    if unknown := [name for name in chosen if name not in offered]:
        raise ValueError(
            f"{report} has no {kind} {', '.join(unknown)}; it has {offered}."
        )


def _open_source(spark: SparkSession, arguments: Arguments) -> Source:
    if arguments.source.startswith("jdbc:"):
        chosen = {
            name: getattr(arguments, name)
            for name in ("connections", "rows_per_task", "catalog_query")
        }
        return DatabaseSource(spark, arguments.source, arguments.schema, **chosen)
    return FileSource(spark, arguments.source)


def _output_results(
    spark: SparkSession, arguments: Arguments, results: Mapping[str, DataFrame]
) -> None:
    if arguments.to:
        Folder(spark, arguments.to).write_all(results)
        return
    for name, df in results.items():
        print(name)
        df.show(arguments.rows, truncate=False)


def _has_failures(findings: DataFrame, sound: str = "ok") -> bool:
    findings.show(findings.count(), truncate=False)
    return not findings.where(findings.status != sound).isEmpty()


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parameter(text: str) -> tuple[str, Any]:
    name, value = _setting(text)
    return name, _parse_value(value)


def _choice(text: str) -> tuple[str, Any]:
    """Like ``_parameter``, but LOW..HIGH is a range whose ends may be left out, and A,B is a list."""
    name, value = _setting(text)
    if _parse_value(value) != value:
        return name, _parse_value(value)
    if ".." in value:
        return name, Between(
            *(_parse_value(end) if end else None for end in value.split("..", 1))
        )
    return name, (
        [_parse_value(part) for part in value.split(",")] if "," in value else value
    )


def _parse_value(text: str) -> Any:
    """The text as a Python literal, a date or a time if it is one, and else as it stands."""
    for read in (ast.literal_eval, date.fromisoformat, datetime.fromisoformat):
        try:
            return read(text)
        except (SyntaxError, ValueError):
            continue
    return text


def _build_parser() -> argparse.ArgumentParser:
    as_written = argparse.RawDescriptionHelpFormatter
    repeated = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser = argparse.ArgumentParser(
        "skyledger", description=__doc__, formatter_class=as_written
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--conf", type=_setting, help="a Spark setting", **repeated)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    source, shown, dated, bound, filtered = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    login = f"a folder of Parquet tables, or a JDBC URL; the login comes from {USER_ENV_VAR} and {PASSWORD_ENV_VAR}"
    source.add_argument("--source", required=True, help=login)
    source.add_argument("--schema", help="the database schema that holds the tables")
    source.add_argument(
        "--connections",
        type=int,
        default=DatabaseSource.connections,
        help="per large table",
    )
    source.add_argument(
        "--rows-per-task", type=int, default=DatabaseSource.rows_per_task
    )
    source.add_argument(
        "--catalog-query",
        default=DB2_CATALOG_QUERY,
        help="lists each object's schema, name and type",
    )
    shown.add_argument(
        "--to",
        help="store whole results in this folder instead of printing their first rows",
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=AS_OF_DATE,
        help=f"the day for ages (default {AS_OF_DATE})",
    )
    bound.add_argument("--set", type=_parameter, help="a parameter", **repeated)
    choices = "a value, a list A,B or a range LOW..HIGH; once any is given, the filters not named are open"
    filtered.add_argument("--filter", type=_choice, help=choices, **repeated)

    def command(
        run: Command, folders: Sequence[str], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name,
            help=purpose,
            description=purpose,
            parents=shared,
            formatter_class=as_written,
        )
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=FOLDERS[folder])
        added.set_defaults(run=run)
        return added

    command(_catalog, [], source, shown)
    command(_preview, [], source, shown).add_argument("table")
    command(_query, [], source, shown, bound).add_argument(
        "text", help="a table is NAME, or `SCHEMA.NAME` in quotes"
    )

    listing = command(_inventory, [], source, shown, bound)
    listing.add_argument(
        "--question",
        help="Spark SQL that counts rows of each_table; :name is a parameter",
    )
    listing.add_argument(
        "--needs",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="ask only tables with these",
    )

    exporting = command(_export, ["to"], source)
    exporting.add_argument("table")
    exporting.add_argument("--columns", nargs="+", default=[])
    exporting.add_argument(
        "--where", help="a Spark SQL condition on the standard column names"
    )
    exporting.add_argument(
        "--name", default=extract.EXPORT_NAME, help="the name of the stored dataset"
    )

    extracting = command(_extract, ["raw"], source)
    extracting.add_argument("--tables", nargs="+", default=RAW_TABLES)
    extracting.add_argument(
        "--again", action="store_true", help="also copy the tables that are complete"
    )

    command(_check_raw, ["raw"])
    command(_verify, ["raw"], source).add_argument(
        "--tables", nargs="+", default=RAW_TABLES
    )

    cleaning = command(_clean, ["raw", "processed"])
    cleaning.add_argument("--exclude", nargs="+", default=[], metavar="TABLE")
    cleaning.add_argument(
        "--keep-repeats", action="store_true", help="keep rows that equal another"
    )
    cleaning.add_argument(
        "--skip-unreadable", action="store_true", help="carry on with the other tables"
    )

    building = command(_build, ["raw", "processed", "output"], dated)
    building.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if a repeated key would multiply rows",
    )

    command(_resume, ["processed"], dated)
    command(_refresh, ["processed", "output"], dated)
    command(_check_outputs, ["output"])

    serving = command(_dashboard, ["processed", "output"], shown, dated)
    for choice in ("--continent", "--distance-band", "--model-family"):
        serving.add_argument(choice, default=ALL)
    serving.add_argument(
        "--top", type=int, default=10, help="bars per chart, from 5 to 30"
    )
    serving.add_argument(
        "--lowest-first",
        action="store_true",
        help="list each chart's bars from the shortest",
    )
    serving.add_argument(
        "--panels", nargs="+", default=[], metavar="PANEL", help="by default all"
    )

    streaming = command(_stream, ["arrivals", "checkpoint", "to"])
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("--processed", help=FOLDERS["processed"])
    streaming.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    streaming.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    streaming.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )
    streaming.add_argument(
        "--file-horizon",
        help="such as 30d; forget and ignore files so much older than the newest",
    )

    command(_view, ["raw", "to"], bound, filtered).add_argument(
        "name", choices=["revenue", "tax", "passenger"]
    )

    reporting = command(_report, ["raw"], shown, bound, filtered)
    reporting.add_argument("name", choices=REPORTS, metavar="NAME")
    reporting.epilog = "reports:\n" + "\n".join(
        f"  {name:33}{report.__doc__}" for name, report in REPORTS.items()
    )
    return parser
