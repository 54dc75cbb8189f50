"""Access to the airline's input tables and to the folders that reports write to."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.clean import clean_folder
from skyledger.operators.cleaning import clean_table
from skyledger.operators.enrichment import enrich_table
from skyledger.operators.master import join_master
from skyledger.schemas import MASTER_TABLE, MASTER_INPUTS, RAW_TABLES
from skyledger.session import new_work_folder
from skyledger.sources.folder import Folder


class AirlineDataset:
    """A raw data folder, plus processed and output folders under ``work_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.raw = Folder(spark, raw_dir)
        self._chosen_work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        return self._chosen_work_dir or new_work_folder(self.spark, "report")

    @cached_property
    def processed(self) -> Folder:
        return Folder(self.spark, f"{self.work_dir}/processed")

    @cached_property
    def output(self) -> Folder:
        return Folder(self.spark, f"{self.work_dir}/output")

    def views(self, output_dir: str | None) -> Folder:
        """Return the output folder for a view's panels, defaulting to one under ``work_dir``."""
        return Folder(self.spark, output_dir or f"{self.work_dir}/views")

    def table(self, name: str) -> DataFrame:
        """Read, clean and enrich a raw table. Tickets are not deduplicated because every row counts as a sale."""
        return enrich_table(
            name, clean_table(name, self.raw.read(name), drop_repeats=name != "tickets")
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently with ``table``."""
        return list(self.raw.for_each(names, self.table).done.values())

    def master(self) -> DataFrame:
        """Return the flight master without materializing it, so that Spark can prune unused columns."""
        return join_master(dict(zip(MASTER_INPUTS, self.tables(*MASTER_INPUTS))))

    def stored_master(self) -> DataFrame:
        """Write the flight master to the processed folder and read it back."""
        return self.processed.write(MASTER_TABLE, self.master())

    def stored_checkpoints(self) -> dict[str, DataFrame]:
        """Clean the raw tables and write them to the processed folder, skipping datasets not in ``RAW_TABLES``."""
        return clean_folder(
            self.raw, self.processed, exclude=set(self.raw.names()) - set(RAW_TABLES)
        ).done
