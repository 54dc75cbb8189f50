"""Clean raw tables and write them as ``<table>_clean`` checkpoints in the processed folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean_table
from skyledger.schemas import CLEAN_SUFFIX
from skyledger.sources.folder import Folder, TableResults


def clean_to_checkpoint(
    raw: Folder, processed: Folder, table: str, *, drop_repeats: bool = True
) -> DataFrame:
    """Clean one table, overwrite its checkpoint and return the new checkpoint."""
    return processed.write(
        table + CLEAN_SUFFIX,
        clean_table(table, raw.read(table), drop_repeats=drop_repeats),
    )


def clean_folder(
    raw: Folder,
    processed: Folder,
    *,
    exclude: Collection[str] = (),
    drop_repeats: bool = True,
    skip_unreadable: bool = False,
) -> TableResults[DataFrame]:
    """Clean every table in the raw folder and return the checkpoints, keyed by raw table name."""
    return raw.for_each(
        (table for table in raw.names() if table not in exclude),
        lambda table: clean_to_checkpoint(
            raw, processed, table, drop_repeats=drop_repeats
        ),
        skip_unreadable=skip_unreadable,
    )


def load_checkpoints(processed: Folder) -> dict[str, DataFrame]:
    """Load every checkpoint in the folder, keyed by its ``<table>_clean`` name."""
    return processed.load(
        name for name in processed.names() if name.endswith(CLEAN_SUFFIX)
    ).done
