"""Extract and export tables from the source."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from skyledger.functions.text import named
from skyledger.operators.columns import (
    lowercase_column_names,
    standard_name,
    standardize_column_names,
)
from skyledger.schemas import RAW_TABLES
from skyledger.sources.folder import Folder
from skyledger.sources.source import Source

log = logging.getLogger(__name__)

EXPORT_NAME = "main_clean"


@dataclass(frozen=True)
class ExtractionResult:
    """The path of every requested table, and the tables copied by this run, read back from storage."""

    paths: dict[str, str]
    copied: dict[str, DataFrame]


def extract(
    source: Source,
    raw: Folder,
    tables: Iterable[str] = RAW_TABLES,
    *,
    again: bool = False,
) -> ExtractionResult:
    """Copy each table in full to the raw folder without cleaning, lowercasing table and column names.

    Complete tables are skipped unless ``again`` is set, so an interrupted extract resumes
    where it left off, and one with no pending tables never connects to the source.
    """
    if source.is_stored_in(raw):
        raise ValueError(f"{raw.root} is the source itself; choose another raw folder.")
    source_names = {table.lower(): table for table in tables}
    complete = set() if again else find_complete_datasets(raw, source_names)
    pending = [name for name in source_names if name not in complete]
    log.info("Extracting %s; already complete: %s", pending, sorted(complete))

    def copy_table(name: str) -> DataFrame:
        return raw.write_parts(
            name,
            [lowercase_column_names(part) for part in source.parts(source_names[name])],
        )

    return ExtractionResult(
        {name: raw.path(name) for name in source_names},
        raw.for_each(pending, copy_table).done,
    )


def find_complete_datasets(folder: Folder, names: Iterable[str]) -> set[str]:
    """Return the subset of ``names`` whose datasets are committed and fully readable."""
    committed = [name for name in names if folder.is_committed(name)]
    return set(
        folder.for_each(committed, folder.count_readable, skip_unreadable=True).done
    )


def export_table(
    source: Source,
    table: str,
    destination: Folder,
    *,
    columns: Sequence[str] = (),
    where: Column | str | None = None,
    name: str = EXPORT_NAME,
) -> DataFrame:
    """Export selected columns and rows of a source table (all by default) with standardized column names.

    ``where`` uses the standardized names. Spark pushes the filter and column selection down to the source.
    """
    if name.lower() == table.lower() and source.is_stored_in(destination):
        raise ValueError(
            f"The export would replace the source table {table}; choose another folder or name."
        )
    df = standardize_column_names(source.table(table))
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*(named(standard_name(column)) for column in columns))
    return destination.write(name, df)
