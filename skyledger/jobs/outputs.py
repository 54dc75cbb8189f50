"""Validate, write, load and check the dashboard outputs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from skyledger.operators.columns import union_all
from skyledger.operators.ranking import descending_order
from skyledger.schemas import OUTPUT_COLUMNS
from skyledger.session import create_small_dataframe
from skyledger.sources.folder import Folder

# Outputs sorted by a measure, descending. Ties, and all other outputs, are ordered by their declared columns.
OUTPUT_SORT_COLUMNS = {
    "flights_by_route": "total_flights",
    "flights_by_continent": "total_flights",
    "fleet_usage": "total_flights",
    "revenue_by_route": "total_revenue",
    "revenue_by_class": "total_revenue",
}


def find_missing_columns(df: DataFrame, name: str) -> list[str]:
    """Return the named output's required columns that are missing from ``df``, in declared order."""
    if name not in OUTPUT_COLUMNS:
        raise KeyError(
            f"{name} is not a dashboard output; those are: {', '.join(OUTPUT_COLUMNS)}."
        )
    return [column for column in OUTPUT_COLUMNS[name] if column not in df.columns]


def validate_output(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, raising if a required column of the named output is missing. Extra columns are allowed."""
    if missing_columns := find_missing_columns(df, name):
        raise ValueError(
            f"The output {name} lacks the columns: {', '.join(missing_columns)}."
        )
    return df


def publish(output: Folder, name: str, df: DataFrame) -> DataFrame:
    """Validate, sort and overwrite one output, and return it as read back from storage."""
    validate_output(df, name)
    columns = OUTPUT_COLUMNS[name]
    sort_order = (
        descending_order(OUTPUT_SORT_COLUMNS[name], *columns)
        if name in OUTPUT_SORT_COLUMNS
        else columns
    )
    return output.write(name, df.orderBy(*sort_order))


def publish_all(
    output: Folder, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish several outputs concurrently. If any fails validation, none is written."""
    for name, df in results.items():
        validate_output(df, name)
    return output.for_each(
        results, lambda name: publish(output, name, results[name])
    ).done


def publish_view(
    folder: Folder, view: str, panels: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite ``<view>_view_<panel>`` for each panel, and return their union as read back from storage."""
    return union_all(
        folder.write_all(
            {f"{view}_view_{name}": panel for name, panel in panels.items()}
        ).values()
    )


def load_outputs(
    output: Folder, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the named outputs, or all expected or found. Unlike ``check_outputs``, raise if any is missing or invalid."""
    names = _list_output_names(output) if names is None else list(names)
    output.require(names)
    return {
        name: validate_output(df, name) for name, df in output.load(names).done.items()
    }


def check_outputs(output: Folder) -> DataFrame:
    """Return the status of each expected or found output: ``ok``, ``missing``, ``missing_columns`` or ``unknown``."""

    def check_output(name: str) -> tuple:
        if output.missing([name]):
            return name, "missing", None, None
        df = output.read(name)
        if name not in OUTPUT_COLUMNS:
            return name, "unknown", None, df.count()
        missing_columns = ",".join(find_missing_columns(df, name))
        return (
            name,
            "missing_columns" if missing_columns else "ok",
            missing_columns or None,
            df.count(),
        )

    results = output.for_each(_list_output_names(output), check_output).done
    schema = "output string, status string, missing_columns string, rows bigint"
    return create_small_dataframe(output.spark, list(results.values()), schema)


def _list_output_names(output: Folder) -> list[str]:
    return list(dict.fromkeys([*OUTPUT_COLUMNS, *output.names()]))
