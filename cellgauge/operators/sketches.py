"""Approximate aggregates using bounded-size sketches, for tables too large to count or sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from cellgauge.functions.columns import column, columns, not_null
from cellgauge.operators.profile import unpivot_measures
from cellgauge.operators.quantiles import QUARTILES
from cellgauge.schema import AREA_KEYS, INGEST_DAY

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_distinct_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Estimate the distinct count of each given column, counting null as a value."""
    estimates_df = df.agg(
        *(hll_sketch_estimate(_hll_sketch(name)).alias(name) for name in col_names)
    )
    return estimates_df.unpivot(
        [], columns(col_names), "column_name", "distinct_estimate"
    )


def approx_quartiles(
    df: DataFrame, group_col: str, measure_cols: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return approximate quartiles and the exact count, min and max per group and measure.

    The relative rank error is at most ``1 / accuracy``.
    """
    values_df = unpivot_measures(df, measure_cols, "measure_name", [group_col]).filter(
        col("value").isNotNull()
    )
    estimates = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values_df.groupBy(column(group_col), "measure_name").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )


def daily_area_sketches(lake_df: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of postal codes per operator and ingest day."""
    return (
        lake_df.filter(not_null(*AREA_KEYS))
        .groupBy("operator", *INGEST_DAY)
        .agg(count("*").alias("lake_rows"), _hll_sketch("postal_code").alias("areas"))
    )


def estimate_area_coverage(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct postal codes per operator by day, month and overall from daily sketches."""
    keys = ["operator", *INGEST_DAY]
    grain = (
        when(grouping("ingest_day") == 0, "day")
        .when(grouping("ingest_month") == 0, "month")
        .otherwise("all")
    )
    rollup_df = daily_sketches_df.groupingSets([keys, keys[:3], keys[:1]], *keys).agg(
        grain.alias("grain"),
        F.sum("lake_rows").alias("lake_rows"),
        hll_sketch_estimate(hll_union_agg("areas")).alias("area_estimate"),
    )
    return rollup_df.select(
        "operator", "grain", *INGEST_DAY, "lake_rows", "area_estimate"
    )


def _hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of the column, hashed first so nulls and empty strings are counted."""
    return hll_sketch_agg(xxhash64(column(col_name)), _HLL_LG_CONFIG_K)
