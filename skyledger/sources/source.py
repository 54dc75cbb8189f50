"""Source systems that tables are extracted from: a relational database or files exported from one.

Creating a source performs no I/O. Tables are read lazily, so ``select``, ``where`` and ``limit``
fetch only the data they need.
"""

import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from os import PathLike
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import quoted
from skyledger.operators.columns import lowercase_column_names
from skyledger.schemas import RAW_TABLES
from skyledger.session import create_small_dataframe
from skyledger.sources.folder import Folder

CATALOG_EXPORT = "catalog_objects"

# Readable object types (table, view) and the database's system schemas.
READABLE_TYPES = ("T", "V")
SYSTEM_SCHEMA_PREFIX = "SYS"
SYSTEM_SCHEMAS = ("NULLID", "SQLJ")


class TableName(NamedTuple):
    """A schema-qualified table name, exactly as the source lists it."""

    schema: str
    name: str


class Source(ABC):
    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a full table, preserving the source's column names."""

    @abstractmethod
    def listed_table(self, table: TableName) -> DataFrame:
        """Like ``table``, but take a qualified name from ``user_tables``."""

    @abstractmethod
    def is_default(self, table: TableName) -> bool:
        """Return whether the table is in the default schema, where unqualified names are resolved."""

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return the ``tabschema``, ``tabname`` and ``tabtype`` of every object in the source."""

    @abstractmethod
    def session_context(self) -> DataFrame:
        """Return one row with ``current_server``, ``current_schema`` and ``current_user``."""

    def is_stored_in(self, folder: Folder) -> bool:
        """Whether writing a table to the folder would replace the source's own."""
        return False

    def parts(self, name: str) -> list[DataFrame]:
        """Return a full table as chunks to be copied sequentially."""
        return [self.table(name)]

    def user_tables(self) -> list[TableName]:
        """Return the readable tables and views outside the system schemas, sorted by schema and name."""
        return sorted(
            TableName(schema, name)
            for schema, name, _ in filter_user_objects(self._listing()).collect()
        )

    def tables(self, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Read multiple tables, lowercasing table and column names."""
        return {
            name.lower(): lowercase_column_names(self.table(name)) for name in names
        }

    def count_rows(self, name: str) -> int:
        return self.table(name).count()

    def count_listed(self, table: TableName) -> int:
        return self.listed_table(table).count()

    def preview(self, name: str, num_rows: int = 10) -> DataFrame:
        return lowercase_column_names(self.table(name)).limit(num_rows)

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Call ``run_parameterized_query`` on the ``user_tables``, loading only those whose names appear in ``sql``.

        Reference a table as `` `schema.name` ``, quoted as a single identifier. The unqualified name also
        works if the table is in the default schema or no other table has that name.
        """
        user_tables = self.user_tables()
        name_counts = Counter(table.name.lower() for table in user_tables)
        aliases = {
            f"{table.schema}.{table.name}": table
            for table in user_tables
            if table.schema
        }
        aliases |= {
            table.name: table
            for table in user_tables
            if self.is_default(table) or name_counts[table.name.lower()] == 1
        }
        referenced_tables = {
            name: self.listed_table(table)
            for name, table in aliases.items()
            if _mentions_identifier(sql, name)
        }
        return run_parameterized_query(self.spark, sql, referenced_tables, parameters)

    def _listing(self) -> DataFrame:
        return self.catalog()


class FileSource(Source):
    """A folder with one Parquet dataset per table. Table names are case-insensitive and subfolders are schemas."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.folder = Folder(spark, root)

    def table(self, name: str) -> DataFrame:
        return self.folder.read(self._stored_name(name))

    def listed_table(self, table: TableName) -> DataFrame:
        return self._schema_folder(table.schema).read(table.name)

    def is_default(self, table: TableName) -> bool:
        return not table.schema

    def preview(self, name: str, num_rows: int = 10) -> DataFrame:
        return lowercase_column_names(
            self.folder.preview(self._stored_name(name), num_rows)
        )

    def is_stored_in(self, folder: Folder) -> bool:
        return self.folder.is_same_place(folder)

    def catalog(self) -> DataFrame:
        """Return the exported catalog if there is one, otherwise build a catalog from the file listing."""
        has_catalog_export = self.folder.exists(self._stored_name(CATALOG_EXPORT))
        return (
            lowercase_column_names(self.table(CATALOG_EXPORT))
            if has_catalog_export
            else self._listing()
        )

    def session_context(self) -> DataFrame:
        return self.spark.sql(
            "SELECT :root AS current_server, current_schema() AS current_schema, current_user() AS current_user",
            {"root": self.folder.root},
        )

    def _listing(self) -> DataFrame:
        schemas = ["", *self.folder.subfolders()]
        catalog_rows = [
            (schema, name, "T")
            for schema in schemas
            for name in self._schema_folder(schema).names()
        ]
        return create_small_dataframe(
            self.spark, catalog_rows, "tabschema string, tabname string, tabtype string"
        )

    def _schema_folder(self, schema: str) -> Folder:
        return Folder(self.spark, f"{self.folder.root}/{schema}")

    def _stored_name(self, name: str) -> str:
        if self.folder.exists(name):
            return name
        return next(
            (
                stored_name
                for stored_name in self.folder.names()
                if stored_name.lower() == name.lower()
            ),
            name,
        )


def filter_user_objects(catalog_df: DataFrame) -> DataFrame:
    """Return the tables and views outside the system schemas, trimming trailing spaces from their names."""
    schema_col = F.col("schema_name")
    return catalog_df.selectExpr(
        "rtrim(tabschema) AS schema_name",
        "rtrim(tabname) AS table_name",
        "tabtype AS table_type",
    ).where(
        F.col("table_type").isin(*READABLE_TYPES)
        & ~schema_col.startswith(SYSTEM_SCHEMA_PREFIX)
        & ~schema_col.isin(*SYSTEM_SCHEMAS)
    )


def run_parameterized_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the named tables, trimming and lowercasing the result's column names.

    Each ``:name`` marker is bound to ``parameters[name]`` as a value and never parsed as SQL. The tables are
    CTEs scoped to this query, so they shadow session views of the same name without replacing them.
    """
    dfs_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(tables.values())
    }
    if dfs_by_placeholder:
        table_bindings = zip(map(quoted, tables), dfs_by_placeholder)
        ctes = ", ".join(
            f"{_escape_braces(name)} AS (TABLE {{{placeholder}}})"
            for name, placeholder in table_bindings
        )
        body = _escape_braces(sql.rstrip("; \t\r\n"))
        sql = f"WITH {ctes} (\n{body}\n)"
    bind_values = {
        name: _to_timestamp_ntz(value) for name, value in (parameters or {}).items()
    }
    return lowercase_column_names(spark.sql(sql, bind_values, **dfs_by_placeholder))


def _mentions_identifier(sql: str, name: str) -> bool:
    return bool(
        re.search(rf"(?<!\w){re.escape(quoted(name)[1:-1])}(?!\w)", sql, re.IGNORECASE)
    )


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def _to_timestamp_ntz(value: Any) -> Any:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal so PySpark does not apply the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")
    return value
