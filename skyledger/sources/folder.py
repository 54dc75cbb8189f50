"""A directory of named Parquet datasets on any file system that Spark supports.

The dataset ``routes`` is stored at ``<folder>/routes.parquet``, either as a single file or as a
directory of part files. An empty ``_routes.begun`` marker is created next to it before each write.
Once that marker exists, the dataset is treated as incomplete whenever ``_SUCCESS`` is missing. This is
needed because a committer may clean up a failed job's temporary files and still leave partial output.
"""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from os import PathLike, fspath
from os.path import realpath
from typing import Generic, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.session import map_concurrently

log = logging.getLogger(__name__)

Result = TypeVar("Result")

EXTENSION = ".parquet"
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
UNCOMMITTED_DIR = "_temporary"
VERIFY_CHECKSUM_OPTION = "parquet.page.verify-checksum.enabled"


class MissingDatasetError(FileNotFoundError):
    """Raised when required datasets are missing from the folder."""


class IncompleteDatasetError(OSError):
    """Raised when a dataset is still being written or its write was interrupted."""


READ_ERRORS = (OSError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class TableResults(Generic[Result]):
    """Per-table outcomes: a result for each successful table and an error message for each skipped one."""

    done: dict[str, Result]
    skipped: dict[str, str]


class Folder:
    """Lists, reads and writes the datasets under ``root``. The constructor performs no I/O."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = fspath(root).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{EXTENSION}"

    def names(self) -> list[str]:
        """Return the sorted names of all datasets, including incomplete ones."""
        return sorted(
            entry.removesuffix(EXTENSION)
            for entry in self.entries()
            if entry.endswith(EXTENSION)
        )

    def entries(self) -> list[str]:
        """Return the names of the non-hidden files and directories under the root."""
        return [
            name
            for name in (status.getPath().getName() for status in self._listing())
            if _is_visible(name)
        ]

    def subfolders(self) -> list[str]:
        """Return the sorted subdirectory names, excluding hidden directories and datasets."""
        names = (
            status.getPath().getName()
            for status in self._listing()
            if status.isDirectory()
        )
        return sorted(
            name for name in names if _is_visible(name) and not name.endswith(EXTENSION)
        )

    def is_same_place(self, other: "Folder") -> bool:
        """Return whether both roots resolve to the same location."""
        return self.address() == other.address()

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries, hidden ones included."""
        return not self._listing()

    def exists(self, name: str) -> bool:
        return self._holds(self.path(name))

    def is_committed(self, name: str) -> bool:
        """Return whether the dataset is a single file or a directory with a success marker."""
        path = self.path(name)
        return self._holds(f"{path}/{SUCCESS_MARKER}") or self._files.isFile(
            self._location(path)
        )

    def committed_at(self, name: str) -> int | None:
        """Return the commit time in milliseconds on the file system's clock, or None if uncommitted."""
        if not self.is_committed(name):
            return None
        marker_path = f"{self.path(name)}/{SUCCESS_MARKER}"
        commit_path = marker_path if self._holds(marker_path) else self.path(name)
        return self._files.getFileStatus(
            self._location(commit_path)
        ).getModificationTime()

    def is_unfinished(self, name: str) -> bool:
        """Return whether a write started but has not committed, or left only an empty directory."""
        path = self.path(name)
        if self.is_committed(name) or not self.exists(name):
            return False
        in_progress_paths = (self._begun_marker(name), f"{path}/{UNCOMMITTED_DIR}")
        return (
            any(map(self._holds, in_progress_paths))
            or not Folder(self.spark, path).entries()
        )

    def missing(self, names: Iterable[str]) -> list[str]:
        """Return the names whose datasets are missing or incomplete."""
        return [
            name for name in names if not self.exists(name) or self.is_unfinished(name)
        ]

    def require(self, names: Iterable[str]) -> None:
        """Raise a ``MissingDatasetError`` listing all missing or incomplete datasets, if there are any."""
        if missing := self.missing(names):
            raise MissingDatasetError(
                f"These datasets are missing from {self.root}: {', '.join(missing)}."
            )

    def read(self, name: str, options: Mapping[str, object] | None = None) -> DataFrame:
        """Read a dataset with its stored schema. An incomplete dataset raises instead of returning partial data."""
        if not self.exists(name):
            raise MissingDatasetError(
                f"The dataset {name} is missing from {self.root}."
            )
        if self.is_unfinished(name):
            raise IncompleteDatasetError(
                f"The dataset {name} in {self.root} was not written to the end."
            )
        return self.spark.read.options(**options or {}).parquet(
            _escape_glob(self.path(name))
        )

    def count_readable(self, name: str) -> int:
        """Count rows while decoding every value. A plain count reads only the footers and misses corruption."""
        observation = Observation()
        df = self.read(
            name, {VERIFY_CHECKSUM_OPTION: True, "ignoreCorruptFiles": False}
        )
        df.observe(observation, F.count("*").alias("rows")).write.format("noop").mode(
            "append"
        ).save()
        return observation.get["rows"]

    def preview(self, name: str, num_rows: int) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows, reading more files only as needed.

        A plain ``limit`` inside a larger plan launches a task for every file and shuffles ``num_rows``
        rows from each to a single partition.
        """
        full_df = self.read(name)
        files = sorted(full_df.inputFiles())
        num_files = 1
        while num_files < len(files):
            subset_df = (
                self.spark.read.schema(full_df.schema)
                .option("basePath", self.path(name))
                .parquet(*files[:num_files])
            )
            if subset_df.count() >= num_rows:
                return subset_df.limit(num_rows)
            num_files *= 4
        return full_df.limit(num_rows)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named dataset with ``df`` and return a DataFrame that reads the written files."""
        return self.write_parts(name, [df])

    def write_parts(self, name: str, parts: Sequence[DataFrame]) -> DataFrame:
        """Like ``write``, but write the parts sequentially. Only the last one creates the success marker."""
        path = self.path(name)
        self._files.create(self._location(self._begun_marker(name))).close()
        for part_number, part_df in enumerate(parts, 1):
            writer = part_df.write.option(
                SUCCESS_MARKER_OPTION, part_number == len(parts)
            )
            writer.parquet(path, mode="overwrite" if part_number == 1 else "append")
        log.info("Wrote %s", path)
        return self.spark.read.schema(parts[0].schema).parquet(_escape_glob(path))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables concurrently under their lowercase names."""
        normalized_tables = {name.lower(): df for name, df in tables.items()}
        if len(normalized_tables) < len(tables):
            raise ValueError(
                f"Some of these table names differ only in case: {sorted(tables)}."
            )
        return map_concurrently(
            self.spark,
            lambda name: self.write(name, normalized_tables[name]),
            normalized_tables,
        )

    def for_each(
        self,
        names: Iterable[str],
        action: Callable[[str], Result],
        *,
        skip_unreadable: bool = False,
    ) -> TableResults[Result]:
        """Run ``action`` on the datasets concurrently. With ``skip_unreadable``, read errors are reported, not raised."""
        skipped = {}

        def run_action(name: str) -> Result | None:
            try:
                return action(name)
            except READ_ERRORS as error:
                if not skip_unreadable:
                    raise
                skipped[name] = _get_root_cause_message(error)
                log.warning("Skipped %s: %s", name, skipped[name])
                return None

        results = map_concurrently(self.spark, run_action, names)
        return TableResults(
            {name: result for name, result in results.items() if name not in skipped},
            skipped,
        )

    def load(
        self, names: Iterable[str], *, skip_unreadable: bool = False
    ) -> TableResults[DataFrame]:
        """Read multiple datasets by name."""
        return self.for_each(names, self.read, skip_unreadable=skip_unreadable)

    def address(self) -> str:
        """Return the canonical root: an absolute path for a local folder, otherwise a fully qualified URI."""
        uri = self._files.makeQualified(self._location(self.root)).toUri()
        return realpath(uri.getPath()) if uri.getScheme() == "file" else uri.toString()

    @cached_property
    def _location(self):
        """Hadoop's ``Path`` class. PySpark has no file system API of its own for HDFS and object stores."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._location(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _begun_marker(self, name: str) -> str:
        return f"{self.root}/_{name}.begun"

    def _holds(self, path: str) -> bool:
        return self._files.exists(self._location(path))

    def _listing(self) -> list:
        return (
            list(self._files.listStatus(self._location(self.root)))
            if self._holds(self.root)
            else []
        )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _get_root_cause_message(error: Exception) -> str:
    """Return the first line of an error's root cause, unwrapping Spark's job failure exceptions."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}".splitlines()[0]
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().splitlines()[0]
