"""Data for bar, box, line and scatter charts, aggregated or sampled to a plottable size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    pmod,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from cellgauge.functions.columns import column
from cellgauge.functions.measures import floor_to, is_finite, measure
from cellgauge.operators.cleaning import deduplicate_readings
from cellgauge.operators.joins import LookupTable
from cellgauge.operators.ordering import top_n_per_group, with_row_number
from cellgauge.operators.profile import unpivot_measures
from cellgauge.operators.quantiles import QUARTILES, exact_quantiles
from cellgauge.workspace import materialize

_Z_SCORE_95 = 1.96
_FENCE_IQRS = 1.5
_FENCE_TOLERANCE = 1e-9


def bar_totals(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the sum of ``y`` per ``x``, with positive and negative subtotals for stacked bars."""
    value = col("_y")
    return (
        df.select(column(x), measure(df, y).alias("_y"))
        .groupBy(column(x))
        .agg(
            F.sum(value).alias("y_total"),
            F.sum(when(value > 0, value)).alias("positive_total"),
            F.sum(when(value < 0, value)).alias("negative_total"),
        )
    )


def box_statistics(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of ``y`` for each ``x``.

    The whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    values = df.select(column(x).alias("_x"), measure(df, y).alias("value"))
    quartile_lookup = LookupTable(exact_quantiles(values, ["_x"], QUARTILES), ["_x"])
    fence_offset = (col("p75") - col("p25")) * _FENCE_IQRS + _FENCE_TOLERANCE
    value = col("value")
    within_fences = value.between(col("p25") - fence_offset, col("p75") + fence_offset)
    return (
        quartile_lookup.attach(values)
        .groupBy("_x", "value_count", *QUARTILES)
        .agg(
            F.min(when(within_fences, value)).alias("lower_whisker"),
            F.max(when(within_fences, value)).alias("upper_whisker"),
            count_if(~within_fences).alias("outlier_count"),
        )
        .withColumnRenamed("_x", x)
    )


def category_means(df: DataFrame, x: str, measures: Sequence[str]) -> DataFrame:
    """Return the unweighted mean and normal-approximation 95% CI per non-null ``x`` and measure."""
    values = unpivot_measures(
        df.filter(column(x).isNotNull()), measures, "measure_name", [x]
    )
    mean = avg("value")
    margin = try_divide(stddev_samp("value") * _Z_SCORE_95, sqrt(count("value")))
    return values.groupBy(column(x), "measure_name").agg(
        count("value").alias("value_count"),
        mean.alias("mean_value"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def line_series(df: DataFrame, x: str, measures: Sequence[str]) -> DataFrame:
    """Return :func:`category_means` with ``x_position``, a row number per measure sorted by ``x``."""
    means = materialize(category_means(df, x, measures))
    return with_row_number(means, ["measure_name"], x, "x_position").select(
        column(x),
        "measure_name",
        "x_position",
        "value_count",
        "mean_value",
        "ci_low",
        "ci_high",
    )


def scatter_grid(
    readings: DataFrame, signal_step: int = 5, precision_step: int = 5
) -> DataFrame:
    """Count each operator's readings in a 2D histogram of signal against GPS precision."""
    signal = col("signal_strength")
    precision = col("gps_precision")
    binned_df = deduplicate_readings(
        readings.filter(signal.isNotNull() & is_finite(precision)),
        "operator",
        floor_to(signal, signal_step).alias("signal_from"),
        floor_to(precision, precision_step).alias("precision_from"),
    )
    grid = binned_df.groupBy("operator", "signal_from", "precision_from").agg(
        count("*").alias("readings")
    )
    operator_total = F.sum("readings").over(Window.partitionBy("operator"))
    return grid.withColumn("operator_share", col("readings") / operator_total)


def sample_per_operator(
    readings: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``size`` readings per operator, for scatter plots.

    Bottom-k sampling on the hashed id makes the result independent of input order and partitioning.
    A first pass finds the minimum hash in each of a few buckets. Any ``size`` of these minima give
    an upper bound on the sampled hashes, so only the few readings within that bound are shuffled.
    """
    id_hash = xxhash64(lit(seed), "reading_id")
    upper_bound = col("_bound")
    hash_buckets = readings.groupBy("operator", pmod(id_hash, lit(2 * size)))
    bounds = (
        hash_buckets.agg(F.min(id_hash).alias("lowest"))
        .groupBy("operator")
        .agg(get(sort_array(collect_list("lowest")), size - 1).alias("_bound"))
    )
    is_candidate = upper_bound.isNull() | (id_hash <= upper_bound)
    candidates = LookupTable(bounds, ["operator"]).attach(readings).filter(is_candidate)
    deduplicated_df = deduplicate_readings(
        candidates, "operator", "measured_at", "signal_strength", "gps_precision"
    )
    sort_order = [id_hash, col("reading_id")]
    return top_n_per_group(
        deduplicated_df, ["operator"], sort_order, size, "draw"
    ).drop("draw")
