"""Schema-driven data profiling for arbitrary tables.

Each function profiles all columns of a table in a small, fixed number of scans rather than one job
per column, and returns one row per table or column. Numeric statistics ignore both null and NaN.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from skyledger.functions.measures import zero_if_null
from skyledger.functions.text import is_blank_sql, literal, quoted
from skyledger.operators.columns import (
    TIME_TYPES,
    numeric_columns,
    select_existing,
    union_all,
    union_by_table,
)
from skyledger.operators.quantiles import (
    MEDIAN,
    interpolate_quantile,
    nearest,
    series_quantiles,
)
from skyledger.session import map_concurrently, create_small_dataframe

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
SKETCH_SIZE_BITS = 14
SKETCH_GROUPS = 1000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

Tables = Mapping[str, DataFrame]
# Returns a column's SQL aggregate expressions, keyed by output name.
Measures = Callable[[StructField], Mapping[str, str]]


def table_shapes(
    tables: Tables,
    extra_aggs: Callable[[str, DataFrame], Sequence[Column]] | None = None,
) -> DataFrame:
    """Return each table's row count, column count, column names and types, and null cell count.

    ``extra_aggs`` returns additional aggregates given a table's name and DataFrame. The built-in
    counts read no columns unless ``null_cells`` is selected.
    """

    def compute_shape(table: str, df: DataFrame) -> DataFrame:
        agg_exprs = (
            f"{literal(table)} AS table",
            "count(*) AS rows",
            f"{len(df.columns)} AS columns",
            f"{literal(','.join(df.columns))} AS column_names",
            f"{literal(','.join(dtype for _, dtype in df.dtypes))} AS column_types",
            " + ".join(f"(count(*) - count({quoted(name)}))" for name in df.columns)
            + " AS null_cells",
        )
        return df.agg(
            *map(F.expr, agg_exprs), *(extra_aggs(table, df) if extra_aggs else ())
        )

    return union_all(compute_shape(table, df) for table, df in tables.items())


def missing_value_counts(tables: Tables) -> DataFrame:
    """Count nulls and blank strings per column, sorted by table and descending missing count.

    Placeholder values do not count as blank.
    """
    return missing_values_by_stage({"": tables}).drop("stage")


def missing_values_by_stage(stages: Mapping[str, Tables]) -> DataFrame:
    """Compute ``missing_value_counts`` for the same tables at several pipeline stages, such as raw and clean."""

    def build_blank_count_sql(field: StructField) -> dict[str, str]:
        is_string = isinstance(field.dataType, StringType)
        return {
            "blanks": (
                f"count(*) FILTER (WHERE {is_blank_sql(field.name)})"
                if is_string
                else "0L"
            )
        }

    counts = union_all(
        _aggregate_per_column(df, build_blank_count_sql, stage=stage, table=table)
        for stage, tables in stages.items()
        for table, df in tables.items()
    )
    return counts.selectExpr(
        "stage",
        "table",
        "column",
        "dtype",
        "rows",
        "nulls AS null_count",
        "blanks AS blank_string_count",
        "nulls + blanks AS missing_count",
        "try_divide(nulls + blanks, rows) AS missing_pct",
    ).orderBy("table", F.desc("missing_count"), "column", "stage")


def column_profile(tables: Tables) -> DataFrame:
    """Return null counts and exact distinct counts per column, sorted by descending null rate.

    Null counts as a distinct value. Columns of the same type are unpivoted and counted together.
    This shuffles narrow rows and takes less than half the time of one ``count_distinct`` per column,
    which expands each value to a full-width row.
    """
    fields = [(table, field) for table, df in tables.items() for field in df.schema]
    exprs_by_type = defaultdict(dict)
    for series, (table, field) in enumerate(fields):
        bigint_sql = _bigint_value_sql(field)
        exprs_by_type[table, LongType() if bigint_sql else field.dataType][series] = (
            bigint_sql or quoted(field.name)
        )
    counts = (
        union_all(
            _count_distinct_values(_unpivot(tables[table], exprs))
            for (table, _), exprs in exprs_by_type.items()
        )
        .groupBy("series")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("rows", "nulls", "n_unique")
            )
        )
    )
    labels = [
        (idx, table, field.name, field.dataType.simpleString())
        for idx, (table, field) in enumerate(fields)
    ]
    return (
        create_small_dataframe(
            counts.sparkSession,
            labels,
            "series int, table string, column string, dtype string",
        )
        .join(counts, "series", "left")
        .select(
            "table",
            "column",
            "dtype",
            zero_if_null("nulls").alias("nulls"),
            zero_if_null("n_unique").alias("n_unique"),
            zero_if_null(F.expr("nulls / rows")).alias("null_rate"),
        )
        .orderBy(F.desc("null_rate"), "table", "column")
    )


def approx_column_profile(
    tables: Tables, size_bits: int = SKETCH_SIZE_BITS
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column.

    Each task shuffles only one HyperLogLog sketch per column. Values are hashed first, which supports
    every data type and counts null and the empty string as values. Sketches are merged in two stages
    so that a single task never has to merge the sketches of all partitions.
    """

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        sketch_exprs = (
            f"struct(count({name}) AS n, hll_sketch_agg(xxhash64({name}), {size_bits:d}) AS sketch)"
            for name in map(quoted, df.columns)
        )
        partial_sketches = df.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"array({', '.join(sketch_exprs)}) AS seen"),
        )
        row_specs = (
            {
                "table": literal(table),
                "column": literal(name),
                "rows": "coalesce(sum(n_rows), 0)",
                "nulls": f"coalesce(sum(n_rows - seen[{idx}].n), 0)",
                "approx_unique": f"hll_sketch_estimate(hll_union_agg(seen[{idx}].sketch))",
            }
            for idx, name in enumerate(df.columns)
        )
        return _aggregate_to_rows(partial_sketches, row_specs)

    return union_all(profile_table(table, df) for table, df in tables.items())


def numeric_summary(tables: Tables) -> DataFrame:
    """Return the minimum, mean, exact median and maximum of every numeric column, as doubles."""

    def summarize_table(table: str) -> DataFrame:
        df = tables[table]
        stats = _compute_numeric_stats(
            select_existing(df, numeric_columns(df) or df.columns), MEDIAN
        ).where("is_numeric")
        return stats.withColumns(
            {"table": F.lit(table), "median": interpolate_quantile("median")}
        )

    summaries = union_by_table(tables, summarize_table)
    return summaries.select("table", "column", "min", "mean", "median", "max").orderBy(
        "table", "column"
    )


def describe(df: DataFrame) -> DataFrame:
    """Return summary statistics for each column.

    All columns get counts. Numeric columns also get the mean, standard deviation, min, max and exact
    quartiles; string, date and timestamp columns get min and max. Quartiles use the nearest value
    without interpolation, and timestamps are truncated to the second. Numeric columns are scanned
    separately because string min/max would disable code generation for the whole aggregation.
    """
    numeric_cols = numeric_columns(df)
    other_cols = [name for name in df.columns if name not in numeric_cols]

    def build_min_max_sql(field: StructField) -> dict[str, str]:
        is_orderable = isinstance(field.dataType, (StringType, DateType, *TIME_TYPES))
        exprs = {
            fn: (
                f"string({fn}({quoted(field.name)}))"
                if is_orderable
                else "string(NULL)"
            )
            for fn in ("min", "max")
        }
        template = (
            "substring_index({}, '.', 1)"
            if isinstance(field.dataType, TIME_TYPES)
            else "{}"
        )
        return {f"{fn}_text": template.format(expr) for fn, expr in exprs.items()}

    def compute_stats(columns: Sequence[str]) -> DataFrame:
        subset = select_existing(df, columns)
        stddev_sql = _build_stddev_sql(subset)
        return _compute_numeric_stats(
            subset,
            QUARTILES,
            lambda field: {"std": stddev_sql[field.name], **build_min_max_sql(field)},
        )

    stats = map_concurrently(
        df.sparkSession,
        compute_stats,
        [tuple(cols) for cols in (numeric_cols, other_cols) if cols],
    )
    return (
        union_all(stats.values())
        .select(
            "column",
            F.expr("rows - nulls AS count"),
            F.expr("nulls AS null_count"),
            "mean",
            "std",
            "min",
            *(nearest(name).alias(name) for name in QUARTILES),
            "max",
            "min_text",
            "max_text",
        )
        .orderBy(
            F.expr(
                f"array_position(array({', '.join(map(literal, df.columns))}), column)"
            )
        )
    )


def numeric_value_sql(field: StructField) -> str:
    """Return SQL for a column's value in its native numeric type, or null for NaN and non-numeric columns."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"if(isnan({quoted(field.name)}), NULL, {quoted(field.name)})"
    return (
        quoted(field.name)
        if isinstance(field.dataType, NumericType)
        else "double(NULL)"
    )


def _aggregate_per_column(
    df: DataFrame, measures: Measures, **labels: str
) -> DataFrame:
    """Return one row per column with its labels, type, row and null counts, and measures, in one aggregation."""

    def build_row_spec(field: StructField) -> dict[str, str]:
        metadata = {
            **labels,
            "column": field.name,
            "dtype": field.dataType.simpleString(),
        }
        counts = {
            "rows": "count(*)",
            "nulls": f"count(*) - count({quoted(field.name)})",
        }
        return {
            **{name: literal(value) for name, value in metadata.items()},
            **counts,
            **measures(field),
        }

    return _aggregate_to_rows(df, map(build_row_spec, df.schema))


def _aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate the whole table into one row per spec, where a spec maps output names to SQL aggregates."""
    struct_args = (
        ", ".join(f"'{name}', {expr}" for name, expr in spec.items())
        for spec in row_specs
    )
    return df.selectExpr(
        "inline(array({}))".format(
            ", ".join(f"named_struct({args})" for args in struct_args)
        )
    )


def _unpivot(df: DataFrame, value_exprs: Mapping[int, str]) -> DataFrame:
    """Unpivot to one (series, value) row per cell. An integer ID is cheaper to group by than a column name."""
    pairs = ", ".join(f"{series}, {expr}" for series, expr in value_exprs.items())
    return df.selectExpr(f"stack({len(value_exprs)}, {pairs}) AS (series, value)")


def _bigint_value_sql(field: StructField) -> str | None:
    """Return SQL that losslessly encodes the column as a bigint, or None if its type is unsupported."""
    dtype = field.dataType
    if isinstance(dtype, DecimalType) and dtype.precision <= 18:
        return f"bigint({quoted(field.name)} * {10**dtype.scale}BD)"
    return f"bigint({quoted(field.name)})" if isinstance(dtype, IntegralType) else None


def _count_distinct_values(cells: DataFrame) -> DataFrame:
    """Count rows, nulls and distinct values in disjoint buckets of each series.

    Bigint values are packed into bitmaps of 64 consecutive integers per row. IDs and amounts are
    densely clustered, so this greatly reduces their shuffle size.
    """
    bucket_sql, n_unique_sql = "value", "1"
    if isinstance(cells.schema["value"].dataType, LongType):
        bucket_sql = "shiftright(value, 6)"
        n_unique_sql = "coalesce(bit_count(bit_or(shiftleft(1L, int(value & 63)))), 1)"
    return (
        cells.groupBy("series", F.expr(f"{bucket_sql} AS part"))
        .agg(F.expr("count(*) AS rows"), F.expr(f"{n_unique_sql} AS n_unique"))
        .selectExpr("series", "rows", "if(part IS NULL, rows, 0) AS nulls", "n_unique")
    )


def _build_stddev_sql(df: DataFrame) -> dict[str, str]:
    """Return SQL for each column's sample standard deviation.

    Values are shifted by the first row's value for numerical stability. Large, closely spaced values
    such as IDs would otherwise lose most of their precision.
    """
    value_exprs = [f"double({numeric_value_sql(field)})" for field in df.schema]
    offsets = df.selectExpr(*value_exprs).first() or [0] * len(value_exprs)
    return {
        name: f"stddev_samp({expr} - double('{offset or 0}'))"
        for name, expr, offset in zip(df.columns, value_exprs, offsets)
    }


def _compute_numeric_stats(
    df: DataFrame,
    probabilities: Mapping[str, float],
    extra_measures: Measures | None = None,
) -> DataFrame:
    """Extend ``_aggregate_per_column`` with each column's numeric min, max, mean and quantiles, as doubles."""

    def build_measures(field: StructField) -> dict[str, str]:
        value_sql = numeric_value_sql(field)
        return {
            "series": str(df.columns.index(field.name)),
            "is_numeric": str(isinstance(field.dataType, NumericType)),
            "n": f"count({value_sql})",
            "min": f"double(min({value_sql}))",
            "max": f"double(max({value_sql}))",
            "mean": f"avg(double({value_sql}))",
            **(extra_measures(field) if extra_measures else {}),
        }

    def get_cells(series_ids: set[int]) -> DataFrame:
        return _unpivot(
            df,
            {
                series: f"double({numeric_value_sql(df.schema[series])})"
                for series in sorted(series_ids)
            },
        )

    return series_quantiles(
        _aggregate_per_column(df, build_measures), get_cells, probabilities
    )
