"""Relational database source with parallel, range-partitioned JDBC reads."""

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from skyledger.operators.columns import lowercase_column_names, text_columns
from skyledger.sources.source import Source, TableName

USER_ENV_VAR = "SKYLEDGER_DB_USER"
PASSWORD_ENV_VAR = "SKYLEDGER_DB_PASSWORD"

# Range partition column (number, timestamp or timestamp string) for parallel reads of each growing table.
PARTITION_COLUMNS = {"tickets": "ticket_id", "passengers": "id", "flights": "departure"}

# Each histogram query uses BINS_PER_COUNT bins. Bins larger than 1 / BINS_PER_TASK of a task's rows are split again.
BINS_PER_COUNT = 64
BINS_PER_TASK = 4
ALL_ROWS_PREDICATE = "1 = 1"

# Catalog and session context queries for Db2. Override them for other databases.
DB2_CATALOG_QUERY = "SELECT tabschema, tabname, type AS tabtype FROM syscat.tables"
DB2_CONTEXT_QUERY = "SELECT CURRENT SERVER AS a, CURRENT SCHEMA AS b, CURRENT USER AS c FROM sysibm.sysdummy1"


def credentials_from_environment(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Read the JDBC ``user`` and ``password`` options from environment variables, omitting any that are unset."""
    env_vars = {"user": USER_ENV_VAR, "password": PASSWORD_ENV_VAR}
    return {
        option: environment[env_var]
        for option, env_var in env_vars.items()
        if env_var in environment
    }


@dataclass
class DatabaseSource(Source):
    """A source that reads the tables of one ``schema`` from a JDBC ``url``.

    ``options`` are passed to Spark's JDBC reader and include the credentials. Tables listed in
    ``split_columns`` are range-partitioned into about ``rows_per_task`` rows per partition, or into one
    partition per connection if that gives smaller partitions. At most ``connections`` partitions of a table
    are read concurrently, each with a fetch size of ``fetch_rows``. Plain lowercase identifiers are left
    unquoted for the database to case-fold; all others are quoted and case-sensitive.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str | None = None
    options: Mapping[str, str] = field(
        default_factory=credentials_from_environment, repr=False
    )
    split_columns: Mapping[str, str] = field(default_factory=PARTITION_COLUMNS.copy)
    connections: int = 16
    rows_per_task: int = 2_000_000
    fetch_rows: int = 50_000
    catalog_query: str = DB2_CATALOG_QUERY
    context_query: str = DB2_CONTEXT_QUERY

    def table(self, name: str) -> DataFrame:
        return self._whole(self._qualified(name), name)

    def listed_table(self, table: TableName) -> DataFrame:
        return self._whole(_quote_table_name(table), table.name)

    def is_default(self, table: TableName) -> bool:
        return self.schema in (table.schema, table.schema.lower())

    def parts(self, name: str) -> list[DataFrame]:
        """Split the table into batches of one task per connection, so a failed task retries only its own range."""
        qualified_name = self._qualified(name)
        predicates = self._ranges(qualified_name, name)
        batches = (
            predicates[start : start + self.connections]
            for start in range(0, len(predicates), self.connections)
        )
        return [
            self._reader().jdbc(self.url, qualified_name, predicates=batch)
            for batch in batches
        ]

    def native_query(self, query: str) -> DataFrame:
        """Push a query down to the database, in its native SQL dialect, over a single connection."""
        return lowercase_column_names(self._reader().option("query", query).load())

    def count_rows(self, name: str) -> int:
        return self._count(self._qualified(name))

    def count_listed(self, table: TableName) -> int:
        return self._count(_quote_table_name(table))

    def preview(self, name: str, rows: int = 10) -> DataFrame:
        return self.native_query(
            f"SELECT * FROM {self._qualified(name)} FETCH FIRST {rows:d} ROWS ONLY"
        )

    def catalog(self) -> DataFrame:
        return self.native_query(self.catalog_query).toDF(
            "tabschema", "tabname", "tabtype"
        )

    def session_context(self) -> DataFrame:
        return self.native_query(self.context_query).toDF(
            "current_server", "current_schema", "current_user"
        )

    def _reader(self) -> DataFrameReader:
        defaults = {
            "url": self.url,
            "fetchsize": self.fetch_rows,
            "preferTimestampNTZ": True,
        }
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _qualified(self, name: str) -> str:
        parts = (part for part in (self.schema, name) if part)
        return ".".join(
            part if part.isidentifier() and part.islower() else _quote_identifier(part)
            for part in parts
        )

    def _count(self, qualified_name: str) -> int:
        return int(
            self.native_query(f"SELECT COUNT(*) AS n FROM {qualified_name}").first()[0]
        )

    def _whole(self, qualified_name: str, name: str) -> DataFrame:
        return (
            self._reader()
            .jdbc(
                self.url, qualified_name, predicates=self._ranges(qualified_name, name)
            )
            .coalesce(self.connections)
        )

    def _ranges(self, qualified_name: str, name: str) -> list[str]:
        """Build predicates that split all rows into disjoint, similarly sized partitions. Nulls go in the first."""
        df = self._reader().jdbc(self.url, qualified_name)
        configured_column = self.split_columns.get(name.lower())
        partition_column = next(
            (
                column
                for column in df.columns
                if column.strip().lower() == configured_column
            ),
            None,
        )
        if partition_column is None:
            return [ALL_ROWS_PREDICATE]
        key = _quote_identifier(partition_column)
        bins = (
            self._days(qualified_name, key)
            if partition_column in text_columns(df)
            else self._narrow_bins(qualified_name, key)
        )
        total_rows = sum(bins.values())
        task_ids = [
            offset * self._tasks(total_rows) // max(total_rows, 1)
            for offset in accumulate(bins.values(), initial=0)
        ]
        boundaries = [
            _to_sql_literal(low)
            for (prev_task_id, _), (task_id, low) in pairwise(zip(task_ids, bins))
            if task_id != prev_task_id
        ]
        if not boundaries:
            return [ALL_ROWS_PREDICATE]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        ]
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _tasks(self, total_rows: int) -> int:
        return max(math.ceil(total_rows / self.rows_per_task), self.connections)

    def _narrow_bins(self, qualified_name: str, key: str) -> dict[Any, int]:
        """Build a histogram of a numeric, date or timestamp column as ``{lower bound: row count}``, sorted by bound.

        The database counts rows in equal-width bins, and oversized bins are subdivided repeatedly.
        An outlier therefore costs one extra query instead of skewing the partitions.
        """
        stats_sql = "MIN(k) AS a, MAX(k) AS b, COUNT(k) AS n"
        pending_bins = (
            self.native_query(
                f"SELECT {stats_sql} FROM (SELECT {key} AS k FROM {qualified_name}) t"
            )
            .where("n > 0")
            .collect()
        )
        total_rows = sum(int(count) for _, _, count in pending_bins)
        bins = {}
        while pending_bins:
            low, high, count = pending_bins.pop()
            if (
                low == high
                or count * BINS_PER_TASK * self._tasks(total_rows) <= total_rows
            ):
                bins[low] = int(count)
                continue
            edges = sorted(
                {
                    high,
                    *(
                        low + (high - low) * i // BINS_PER_COUNT
                        for i in range(1, BINS_PER_COUNT)
                    ),
                }
            )
            when_clauses = " ".join(
                f"WHEN {key} < {_to_sql_literal(edge)} THEN {bin_id}"
                for bin_id, edge in enumerate(edges)
            )
            range_predicate = (
                f"{key} BETWEEN {_to_sql_literal(low)} AND {_to_sql_literal(high)}"
            )
            bin_query = f"SELECT {key} AS k, CASE {when_clauses} ELSE -1 END AS bin FROM {qualified_name} WHERE {range_predicate}"
            pending_bins += self.native_query(
                f"SELECT {stats_sql} FROM ({bin_query}) t GROUP BY bin"
            ).collect()
        return dict(sorted(bins.items()))

    def _days(self, qualified_name: str, key: str) -> dict[str, int]:
        """Count rows by the yyyy-MM-dd prefix of a timestamp string column, sorted by date."""
        day_expr = f"SUBSTR({key}, 1, 10)"
        query = f"SELECT {day_expr} AS a, COUNT(*) AS n FROM {qualified_name} WHERE {key} LIKE '____-__-__%' GROUP BY {day_expr}"
        return dict(
            sorted(
                self.native_query(query)
                .where("a RLIKE '^[0-9]{4}-[01][0-9]-[0-3][0-9]$'")
                .collect()
            )
        )


def _to_sql_literal(value: Any) -> str:
    return f"'{value}'" if isinstance(value, (date, str)) else str(value)


def _quote_table_name(table: TableName) -> str:
    return ".".join(map(_quote_identifier, table))


def _quote_identifier(identifier: str) -> str:
    """Quote an identifier using ANSI SQL double quotes, escaping any embedded quotes."""
    return '"{}"'.format(identifier.replace('"', '""'))
