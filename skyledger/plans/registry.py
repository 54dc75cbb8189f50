"""Registry for looking up reports and their reference SQL by name."""

from collections.abc import Callable
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame

from skyledger.plans import (
    dashboard,
    flights,
    ingest,
    passengers,
    quality,
    revenue,
    tables,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (ingest, tables, quality, flights, revenue, passengers, dashboard)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = files(__package__) / "sql"


def list_reports_with_sql() -> list[str]:
    """List the reports that have reference SQL. The others are approximations or fitted models."""
    return [name for name in REPORTS if (_SQL_FOLDER / f"{name}.sql").is_file()]


def get_report_sql(name: str) -> str:
    """Return the DuckDB SQL that reproduces a report from the raw tables, using its default parameters."""
    return add_cleaned_table_ctes(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def add_cleaned_table_ctes(query: str) -> str:
    """Prepend the CTEs that define the cleaned tables to a DuckDB query."""
    ctes = (_SQL_FOLDER / "cleaned_tables.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
