"""Exploratory data analysis helpers for unfamiliar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.dates import iso_weekday, parse_date
from skyledger.functions.measures import sum_money, safe_divide
from skyledger.functions.text import named, trim_whitespace
from skyledger.operators.columns import temporal_columns, text_columns
from skyledger.operators.joins import broadcast_if_small, null_safe_join
from skyledger.operators.profiling import numeric_value_sql
from skyledger.operators.quantiles import MEDIAN, group_quantiles, interpolate_quantile
from skyledger.operators.ranking import descending_order, top_n, top_n_per_group
from skyledger.session import materialize


def top_categories(
    df: DataFrame, columns: Sequence[str] | None = None, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent values of each column, including null. Defaults to all string columns."""
    columns = text_columns(df) if columns is None else list(columns)
    if not columns:
        raise ValueError("There is no column to count values of.")
    counts_df = (
        df.select(
            F.posexplode(
                F.array(*(named(name).cast("string") for name in columns))
            ).alias("position", "value")
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    top_df = top_n_per_group(
        counts_df, ["position"], n, descending_order("n_rows", "value")
    )
    return top_df.select(
        F.lit(columns)[F.col("position")].alias("column"), "rank", "value", "n_rows"
    )


def numeric_summary_by_category(
    df: DataFrame, category: str, value: str, n: int = 10
) -> DataFrame:
    """Return the row count, mean, exact median, min and max of ``value`` for the top ``n`` categories by mean.

    Categories with only null values rank first, since they indicate missing data. Medians are computed
    only for the returned categories, and nothing is collected to the driver regardless of ``n``.
    """
    field = df.schema[value]
    values_df = df.select(
        named(category).alias("category"),
        F.expr(numeric_value_sql(field)).alias("value"),
    )
    is_money = isinstance(field.dataType, DecimalType) and field.dataType.scale == 2
    mean = (
        safe_divide(sum_money("value"), F.count("value"))
        if is_money
        else F.expr("avg(double(value))")
    )
    agg_exprs = ("count(*) AS n_rows", "min(value) AS min", "max(value) AS max")
    stats_df = values_df.groupBy("category").agg(
        *map(F.expr, agg_exprs), mean.alias("mean")
    )
    sort_order = [F.desc_nulls_first("mean"), F.asc_nulls_last("category")]
    top_df = materialize(top_n(stats_df, n, sort_order))
    top_values_df = null_safe_join(
        values_df.dropna(subset="value"),
        broadcast_if_small(top_df, rows=n),
        ["category"],
        "semi",
    )
    medians_df = group_quantiles(
        materialize(top_values_df.groupBy("category", "value").count()),
        ["category"],
        "value",
        MEDIAN,
    )
    summary_df = null_safe_join(top_df, medians_df, ["category"], "left").orderBy(
        "rank"
    )
    return summary_df.select(
        "rank",
        F.col("category").alias(category),
        "n_rows",
        F.col("mean").alias(f"avg_{value}"),
        interpolate_quantile("median").cast("double").alias(f"median_{value}"),
        F.col("min").alias(f"min_{value}"),
        F.col("max").alias(f"max_{value}"),
    )


def add_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Convert a date-like column to a date and add its ``year``, ``month`` and ``weekday`` (Monday = 1).

    Strings must be valid yyyy-MM-dd dates after trimming; anything else becomes null.
    """
    date_col = named(column)
    if column in temporal_columns(df):
        parsed_df = df.withColumn(column, F.to_date(date_col))
    else:
        parsed_df = df.withColumn(column, date_col.cast("string")).withColumn(
            column, parse_date(trim_whitespace(column))
        )
    return parsed_df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "weekday": iso_weekday(date_col),
        }
    )


def count_by_date_parts(
    df: DataFrame, column: str, parts: Sequence[str] = ("year", "month")
) -> DataFrame:
    """Count rows by the given parts of a date-like column. Rows with a null date form one group."""
    return add_date_parts(df, column).groupBy(*parts).agg(F.count("*").alias("n_rows"))
