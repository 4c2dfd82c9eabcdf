"""Additive KPI totals: the sums and counts needed to compute true means.

A mean of means is biased towards small groups, so these totals are what gets stored, merged and
rolled up. Means are computed in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from cellgauge.functions.columns import column
from cellgauge.functions.measures import measure
from cellgauge.schema import LOG_FIELD_MAPPING, RecordFieldMapping

TOTALS_COLUMN_TYPES = {
    "row_count": "bigint",
    "signal_sum": "double",
    "signal_count": "bigint",
    "precision_sum": "double",
    "precision_count": "bigint",
    "count_status": "bigint",
}
TOTALS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TOTALS_COLUMN_TYPES.items()
)


def aggregate_kpi_totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    field_mapping: RecordFieldMapping = LOG_FIELD_MAPPING,
) -> DataFrame:
    """Aggregate raw rows into KPI totals per group."""
    measures_df = df.withColumns(
        {
            "_signal": measure(df, field_mapping.signal),
            "_precision": measure(df, field_mapping.precision),
        }
    )
    return measures_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum("_signal").alias("signal_sum"),
        count("_signal").alias("signal_count"),
        F.sum("_precision").alias("precision_sum"),
        count("_precision").alias("precision_count"),
        count(column(field_mapping.status)).alias("count_status"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMN_TYPES]


def mean_signal_expr() -> Column:
    """Compute the mean signal from a row of totals, or null if there are no values."""
    return try_divide("signal_sum", "signal_count")


def mean_precision_expr() -> Column:
    """Compute the mean GPS precision from a row of totals, or null if there are no values."""
    return try_divide("precision_sum", "precision_count")


def reading_kpi_exprs() -> list[Column]:
    """Return the expressions that derive the KPIs for reading reports from a row of totals."""
    return [
        col("row_count").alias("readings"),
        mean_signal_expr().alias("avg_signal_strength"),
        mean_precision_expr().alias("avg_gps_precision"),
        col("count_status"),
    ]
