"""Data quality reports: raw table profiling and key integrity checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.inspection import PREVIEW_ROWS, describe_previews, load_previews
from skyledger.operators import explore, integrity, profiling
from skyledger.operators.cleaning import clean_table
from skyledger.operators.columns import union_all
from skyledger.operators.filters import FilterValue, apply_filters
from skyledger.operators.master import join_master
from skyledger.plans.airline import AirlineDataset
from skyledger.schemas import BUSINESS_KEYS, MASTER_INPUTS, RAW_TABLES
from skyledger.sources.folder import Folder

LARGE_TABLES = ("flights", "passengers", "tickets")
DATED_COLUMNS = (("tickets", "departure"), ("passengers", "birth_date"))


def table_preview(
    spark: SparkSession,
    raw_dir: str,
    rows: int = PREVIEW_ROWS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Load a preview of each raw table and report its size and schema alongside the full table size."""
    raw_folder = Folder(spark, raw_dir)
    summary_df = describe_previews(
        raw_folder,
        load_previews(raw_folder, RAW_TABLES, rows, skip_unreadable=skip_unreadable),
    )
    return summary_df if skip_unreadable else summary_df.drop("issue")


def numeric_summary_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the min, mean, exact median and max of every numeric column in the raw tables."""
    return profiling.numeric_summary(Folder(spark, raw_dir).load(RAW_TABLES).done)


def missing_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count nulls and blank strings in every column, before and after cleaning."""
    raw_tables = Folder(spark, raw_dir).load(RAW_TABLES).done
    cleaned_tables = {table: clean_table(table, df) for table, df in raw_tables.items()}
    return profiling.missing_values_by_stage(
        {"raw": raw_tables, "clean": cleaned_tables}
    )


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the null count, null rate and exact distinct count of every column in the large raw tables."""
    return profiling.column_profile(Folder(spark, raw_dir).load(LARGE_TABLES).done)


def approx_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per column of the large raw tables, without shuffling rows."""
    return profiling.approx_column_profile(
        Folder(spark, raw_dir).load(LARGE_TABLES).done
    )


def table_describe(
    spark: SparkSession, raw_dir: str, table: str = "tickets"
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every column of a raw table."""
    return profiling.describe(Folder(spark, raw_dir).read(table))


def top_categories(
    spark: SparkSession,
    raw_dir: str,
    table: str = "tickets",
    columns: Sequence[str] | None = None,
    n: int = 10,
    where: Mapping[str, FilterValue] | None = None,
) -> DataFrame:
    """Return the most frequent values in a raw table's string columns, optionally filtering rows first."""
    return explore.top_categories(
        apply_filters(Folder(spark, raw_dir).read(table), where or {}), columns, n
    )


def numeric_summary_by_category(
    spark: SparkSession,
    raw_dir: str,
    category: str = "route_code",
    value: str = "price",
    n: int = 10,
) -> DataFrame:
    """Compute the mean, median, min and max of a ticket amount for the top ``n`` categories by mean."""
    return explore.numeric_summary_by_category(
        AirlineDataset(spark, raw_dir).table("tickets"), category, value, n
    )


def monthly_trend(
    spark: SparkSession,
    raw_dir: str,
    columns: Sequence[tuple[str, str]] = DATED_COLUMNS,
) -> DataFrame:
    """Count rows by year and month for each (table, column) pair. Columns may hold typed dates or date strings."""
    tables = Folder(spark, raw_dir).load({table for table, _ in columns}).done
    return union_all(
        explore.count_by_date_parts(tables[table], column).select(
            F.lit(f"{table}.{column}").alias("source"), "*"
        )
        for table, column in columns
    ).orderBy("source", "year", "month")


def flight_master_join_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the master table's four joins for unmatched rows and duplicate keys, and its row count against flights."""
    tables = AirlineDataset(spark, raw_dir).tables(*MASTER_INPUTS)
    return integrity.check_master_joins(
        *tables, join_master(dict(zip(MASTER_INPUTS, tables)))
    )


def ticket_join_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the joins from tickets to routes, passengers and flights for unmatched rows and fan-out."""
    return integrity.check_ticket_joins(
        *AirlineDataset(spark, raw_dir).tables(
            "tickets", "routes", "passengers", "flights"
        )
    )


def unmatched_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return flights with no matching route or no matching aircraft."""
    return integrity.find_unmatched_flights(
        *AirlineDataset(spark, raw_dir).tables("flights", "routes", "airplanes")
    )


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return business keys that are duplicated after cleaning and would cause join fan-out."""
    raw_tables = Folder(spark, raw_dir).load(BUSINESS_KEYS).done
    return integrity.duplicate_keys(
        {
            table: clean_table(table, df, drop_repeats=False)
            for table, df in raw_tables.items()
        }
    )
