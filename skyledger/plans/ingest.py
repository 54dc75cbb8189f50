"""Reports on the data source and on the jobs that populate the raw, processed and output folders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.build import build_dashboard_data
from skyledger.jobs.extract import extract
from skyledger.jobs.inspection import compute_control_totals
from skyledger.operators.profiling import table_shapes
from skyledger.plans.airline import AirlineDataset
from skyledger.session import new_work_folder
from skyledger.sources import catalog
from skyledger.sources.folder import Folder
from skyledger.sources.source import FileSource, filter_user_objects

CABIN_REVENUE_QUERY = """
    SELECT route_code AS ROUTE_CODE, count(*) AS N_ROWS, sum(total_amount) AS REVENUE
    FROM tickets
    WHERE class = :cabin AND departure >= :start AND departure < :end
    GROUP BY route_code
"""


def source_catalog_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source's user tables and views, each with the count of objects of that type in its schema."""
    return catalog.list_user_objects(FileSource(spark, source_dir))


def source_catalog_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the user tables and views in each source schema."""
    user_objects = filter_user_objects(FileSource(spark, source_dir).catalog())
    return catalog.count_objects(user_objects).orderBy("schema_name", "table_type")


def source_parameter_query(
    spark: SparkSession,
    source_dir: str,
    cabin: str = "business",
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Run a parameterized query on the source for uncleaned revenue per route, for one cabin and period."""
    return FileSource(spark, source_dir).query(
        CABIN_REVENUE_QUERY, {"cabin": cabin, "start": start, "end": end}
    )


def source_extract(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the six source tables into a raw folder and return the shape of each written table."""
    raw_folder = Folder(spark, f"{work_dir or new_work_folder(spark, 'extract')}/raw")
    extracted_tables = extract(
        FileSource(spark, source_dir), raw_folder, again=True
    ).copied
    return table_shapes(extracted_tables).drop("column_types")


def raw_folder_clean(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the airline's raw tables into checkpoints and return row counts before and after cleaning."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    checkpoints = airline.stored_checkpoints()
    raw_counts = table_shapes(airline.raw.load(checkpoints).done).selectExpr(
        "table", "rows AS raw_rows"
    )
    return raw_counts.join(
        table_shapes(checkpoints).select("table", "rows", "columns", "null_cells"),
        "table",
    )


def dashboard_data_build(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full build and return the size and control totals of the 13 datasets it writes."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    build_result = build_dashboard_data(airline.raw, airline.processed, airline.output)
    tier = F.when(F.col("dataset").isin(*build_result.outputs), "output").otherwise(
        "processed"
    )
    return compute_control_totals(
        {**build_result.processed, **build_result.outputs}
    ).select("dataset", tier.alias("tier"), "rows", "columns", "counted", "revenue")
