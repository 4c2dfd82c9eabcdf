"""Table profiling: size, schema, preview, cardinality and column statistics.

The number of scans is independent of the number of columns, and every column is reported even
for an empty table. Broadcast DataFrames have at most one row per profiled column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from cellgauge.functions.columns import column, columns, row_bytes
from cellgauge.functions.measures import measure, parse_measure
from cellgauge.operators.quantiles import QUARTILES, exact_quantiles


def preview(
    df: DataFrame, order_by: Sequence[str] = (), num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows; deterministic if ``order_by`` has no ties."""
    return (df.orderBy(*columns(order_by)) if order_by else df).limit(num_rows)


def overview(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and uncompressed data size."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        coalesce(F.sum(row_bytes(df.schema)), lit(0)).alias("data_bytes"),
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name and data type."""
    fields = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.sparkSession.tvf.inline(array(*fields))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_measures(
    df: DataFrame,
    measure_cols: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``measure_cols``, with names in ``variable_col`` and numeric values in ``value``."""
    return _unpivot(
        df,
        {name: measure(df, name) for name in measure_cols},
        variable_col,
        "value",
        id_cols,
    )


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``column_value`` (string or null) per ``column_name``."""
    string_exprs = {name: column(name).cast("string") for name in col_names}
    unpivoted_df = _unpivot(df, string_exprs, "column_name", "column_value")
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("frequency")
    )


def distinct_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the distinct values of each given column, including null."""
    return value_counts(df, col_names).drop("frequency")


def distinct_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each given column, counting null as a value."""
    counts_df = (
        value_counts(df, col_names)
        .groupBy("column_name")
        .agg(count("*").alias("distinct_count"))
    )
    return _fill_missing_column_stats(counts_df, col_names, ["distinct_count"])


def describe_text(counts_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return per-column counts, cardinality and text range from materialized :func:`value_counts`.

    ``mean_value`` and ``stddev_value`` cover the values that parse as numbers. Each distinct string
    is parsed once, and variance is computed from deviations from the mean for numerical stability.
    """
    text = col("column_value")
    frequency = col("frequency")
    number = col("number")
    counts_df = counts_df.withColumn("number", parse_measure(text))
    numeric_count = F.sum(when(number.isNotNull(), frequency))
    means_df = counts_df.groupBy("column_name").agg(
        (F.sum(number * frequency) / numeric_count).alias("mean")
    )
    sum_of_squares = F.sum(F.pow(number - col("mean"), 2) * frequency)
    stats_df = (
        counts_df.join(broadcast(means_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(text.isNotNull(), frequency)).alias("non_null_count"),
            count("*").alias("distinct_count"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
            F.max("mean").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, numeric_count - 1)).alias("stddev_value"),
        )
    )
    return _fill_missing_column_stats(
        stats_df, col_names, ["row_count", "non_null_count", "distinct_count"]
    )


def text_statistics(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, cardinality and mode (the smallest value on ties)."""
    counts_df = value_counts(df, col_names).filter(col("column_value").isNotNull())
    mode_struct = F.min(struct((-col("frequency")).alias("rarity"), "column_value"))
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum("frequency").alias("value_count"),
        count("*").alias("unique_count"),
        mode_struct["column_value"].alias("top_value"),
        F.max("frequency").alias("top_count"),
    )
    return _fill_missing_column_stats(
        stats_df, col_names, ["value_count", "unique_count", "top_count"]
    )


def numeric_statistics(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each given column."""
    values_df = unpivot_measures(df, col_names, "column_name")
    summary_exprs = [
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    leading_cols = [
        "column_name",
        "value_count",
        "mean_value",
        "stddev_value",
        "min_value",
    ]
    stats_df = exact_quantiles(
        values_df, ["column_name"], QUARTILES, also=summary_exprs
    )
    reordered_df = stats_df.select(*leading_cols, *QUARTILES, "max_value")
    return _fill_missing_column_stats(reordered_df, col_names, ["value_count"])


def column_statistics(df: DataFrame) -> DataFrame:
    """Return statistics for the numeric columns, or for all columns as text if none is numeric."""
    numeric_cols = numeric_columns(df)
    return (
        numeric_statistics(df, numeric_cols)
        if numeric_cols
        else text_statistics(df, df.columns)
    )


def _unpivot(
    df: DataFrame,
    value_exprs: dict[str, Column],
    variable_col: str,
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    wide_df = df.select(
        *columns(id_cols),
        *(expr.alias(f"_{i}") for i, expr in enumerate(value_exprs.values())),
    )
    aliased_cols = [col(f"_{i}").alias(name) for i, name in enumerate(value_exprs)]
    return wide_df.unpivot(columns(id_cols), aliased_cols, variable_col, value_col)


def _fill_missing_column_stats(
    stats_df: DataFrame, col_names: Sequence[str], zero_fill_cols: list[str]
) -> DataFrame:
    """Add rows for columns missing from ``stats_df``, which has at most one row per column."""
    expected_df = stats_df.sparkSession.tvf.explode(lit(list(col_names))).toDF(
        "column_name"
    )
    return expected_df.join(broadcast(stats_df), "column_name", "left").fillna(
        0, zero_fill_cols
    )
