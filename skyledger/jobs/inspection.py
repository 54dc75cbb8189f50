"""Read-only integrity checks, previews and summaries of datasets."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import MONEY_TYPE, total
from skyledger.operators.enrichment import select_business_columns
from skyledger.operators.profiling import table_shapes
from skyledger.schemas import RAW_TABLES
from skyledger.session import materialize, create_small_dataframe
from skyledger.sources.folder import Folder, TableResults

PREVIEW_ROWS = 10_000


class Preview(NamedTuple):
    """A subset of a table's rows, and its total row count."""

    rows: DataFrame
    total_rows: int


def check_raw_files(raw: Folder, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Return one row per expected table: ``ok`` with its shape, ``missing``, or ``needs_repull`` with the error.

    Every value is decoded, so a corrupt Parquet page is detected even if the footer is intact.
    """

    def get_shape(table: str) -> tuple[int, int]:
        return raw.count_readable(table), len(raw.read(table).columns)

    shapes = raw.for_each(filter(raw.exists, tables), get_shape, skip_unreadable=True)

    def build_status_row(table: str) -> tuple:
        if table in shapes.done:
            return table, "ok", *shapes.done[table], None
        if table in shapes.skipped:
            return table, "needs_repull", None, None, shapes.skipped[table]
        return table, "missing", None, None, "file does not exist"

    schema = "table string, status string, rows bigint, columns int, issue string"
    return create_small_dataframe(
        raw.spark, [build_status_row(table) for table in tables], schema
    )


def load_previews(
    raw: Folder,
    tables: Sequence[str] = RAW_TABLES,
    rows: int = PREVIEW_ROWS,
    *,
    skip_unreadable: bool = False,
) -> TableResults[Preview]:
    """Return a preview of each table, keyed by name, and the error for each skipped table.

    Rows are materialized and the full table is counted eagerly, so a preview cannot fail after it is returned.
    """

    def load_preview(table: str) -> Preview:
        return Preview(materialize(raw.preview(table, rows)), raw.read(table).count())

    return raw.for_each(tables, load_preview, skip_unreadable=skip_unreadable)


def describe_previews(raw: Folder, previews: TableResults[Preview]) -> DataFrame:
    """Return each table's preview shape, schema and total row count, or the ``issue`` it was skipped for."""

    def describe_preview(table: str) -> tuple:
        df, total_rows = previews.done[table]
        names, types = zip(*df.dtypes)
        return (
            table,
            total_rows,
            df.count(),
            len(names),
            ",".join(names),
            ",".join(types),
            None,
        )

    skipped_rows = [
        (table, None, None, None, None, None, issue)
        for table, issue in previews.skipped.items()
    ]
    shape_fields = "table string, total_rows bigint, loaded_rows bigint, columns int"
    summary_rows = [
        *raw.for_each(previews.done, describe_preview).done.values(),
        *skipped_rows,
    ]
    return create_small_dataframe(
        raw.spark,
        summary_rows,
        f"{shape_fields}, column_names string, column_types string, issue string",
    )


def describe_enriched(enriched: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and ``added_columns`` of each enriched table."""

    def list_added_columns(table: str, df: DataFrame) -> list[Column]:
        return [
            F.lit(",".join(select_business_columns(table, df).columns)).alias(
                "added_columns"
            )
        ]

    return table_shapes(enriched, list_added_columns).select(
        "table", "rows", "columns", "added_columns"
    )


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's shape and, where present, its flight or ticket count (``counted``) and ``revenue``.

    These totals must reconcile across outputs that aggregate the same flights or tickets.
    """

    def build_aggregates(_name: str, df: DataFrame) -> list[Column]:
        def sum_first_present(*candidates: str) -> Column:
            return next(
                (total(name) for name in candidates if name in df.columns), F.lit(None)
            )

        return [
            sum_first_present("total_flights", "n_tickets")
            .cast("bigint")
            .alias("counted"),
            sum_first_present("total_revenue").cast(MONEY_TYPE).alias("revenue"),
        ]

    return table_shapes(datasets, build_aggregates).selectExpr(
        "table AS dataset", "rows", "columns", "counted", "revenue"
    )
