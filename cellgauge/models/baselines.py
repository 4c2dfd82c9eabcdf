"""Signal baselines: sigma-clipped per area, and adjusted for area effects per carrier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cellgauge.operators.cleaning import select_area_signals, union_by_name
from cellgauge.operators.joins import LookupTable
from cellgauge.operators.quantiles import Histogram
from cellgauge.schema import AREA_KEYS
from cellgauge.workspace import materialize

# An area with at most this many distinct signal levels is clipped within a single row.
LEVELS_PER_ROW = 4096

_TOLERANCE = 1e-9


def compute_clipped_baselines(
    readings: DataFrame, max_deviations: float = 3
) -> DataFrame:
    """Compute each area's mean and standard deviation after iterative sigma clipping.

    Clipping works on counts per signal level. Integer dBm values give an area a few hundred levels,
    which are clipped to convergence in one pass. Areas with more than ``LEVELS_PER_ROW`` levels
    fall back to iterative joins.
    """
    signal = col("signal_strength").cast("double")
    level_counts = Histogram.of(
        select_area_signals(readings).distinct(), AREA_KEYS, signal
    ).counts
    area_sizes = level_counts.groupBy(*AREA_KEYS).agg(
        F.count("*").alias("levels"), F.sum("frequency").alias("readings")
    )
    oversized_areas = LookupTable(
        area_sizes.filter(col("levels") > LEVELS_PER_ROW).drop("levels"), AREA_KEYS
    )
    if not oversized_areas.size_bytes:
        return _clip_with_arrays(level_counts, max_deviations)
    return union_by_name(
        [
            _clip_with_arrays(
                oversized_areas.attach(level_counts, "left_anti"), max_deviations
            ),
            _clip_with_joins(oversized_areas.attach(level_counts), max_deviations),
        ]
    )


def area_adjusted_signal(readings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute each carrier's mean signal, both raw and adjusted for area effects.

    Fits signal = carrier level + area effect by alternating means, starting from zero effects. The
    fit uses only the count and sum per carrier and area, so the readings are scanned once and
    even the largest carrier's window holds one row per postal code.
    """
    area_stats = (
        select_area_signals(readings)
        .distinct()
        .groupBy(*AREA_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.sum(col("signal_strength").cast("double")).alias("signal_sum"),
            lit(0.0).alias("effect"),
        )
    )

    def sum_residuals(col_name: str) -> Column:
        return F.sum(col("signal_sum") - col("readings") * col(col_name))

    count = F.sum("readings")
    carrier_window = Window.partitionBy("operator")
    area_window = Window.partitionBy("postal_code")
    for _ in range(num_iterations - 1):
        area_stats = area_stats.withColumn(
            "level",
            sum_residuals("effect").over(carrier_window) / count.over(carrier_window),
        )
        area_stats = area_stats.withColumn(
            "effect", sum_residuals("level").over(area_window) / count.over(area_window)
        )
    return area_stats.groupBy("operator").agg(
        count.alias("readings"),
        (F.sum("signal_sum") / count).alias("raw_signal"),
        (sum_residuals("effect") / count).alias("adjusted_signal"),
    )


def _is_within_deviations(
    value: Column, mean: Column, stddev: Column, max_deviations: float
) -> Column:
    return stddev.isNull() | (
        F.abs(value - mean) <= stddev * max_deviations + _TOLERANCE
    )


def _clip_with_arrays(level_counts: DataFrame, max_deviations: float) -> DataFrame:
    """Collect each area's levels into an array and sigma-clip it to convergence."""

    def update_moments(acc: Column, level: Column) -> Column:
        count = acc["count"] + level["frequency"]
        delta = level["value"] - acc["mean"]
        weight = level["frequency"] / count
        return struct(
            count.alias("count"),
            (acc["mean"] + delta * weight).alias("mean"),
            (acc["squares"] + delta * delta * acc["count"] * weight).alias("squares"),
        )

    def compute_moments(levels: Column) -> Column:
        return aggregate(
            levels,
            expr("struct(0L AS count, 0D AS mean, 0D AS squares)"),
            update_moments,
        )

    def compute_stddev(moments: Column) -> Column:
        return sqrt(try_divide(moments["squares"], moments["count"] - 1))

    def build_state(levels: Column, previous_count: Column) -> Column:
        return struct(
            levels.alias("kept"),
            compute_moments(levels).alias("now"),
            previous_count.alias("before"),
        )

    def clip_once(state: Column, _level: Column) -> Column:
        moments = state["now"]
        inliers = F.filter(
            state["kept"],
            lambda level: _is_within_deviations(
                level["value"], moments["mean"], compute_stddev(moments), max_deviations
            ),
        )
        return when(moments["count"] == state["before"], state).otherwise(
            build_state(inliers, moments["count"])
        )

    areas = level_counts.groupBy(*AREA_KEYS).agg(
        F.sum("frequency").alias("readings"),
        sort_array(collect_list(struct("value", "frequency"))).alias("levels"),
    )
    # Each pass but the last removes a level, so there are at most as many passes as levels.
    initial_state = build_state(col("levels"), lit(-1).cast("bigint"))
    clipped = areas.withColumn(
        "final",
        aggregate("levels", initial_state, clip_once, lambda state: state["now"]),
    )
    return clipped.select(
        *AREA_KEYS,
        "readings",
        col("final.count").alias("kept_readings"),
        col("final.mean").alias("baseline_signal"),
        compute_stddev(col("final")).alias("baseline_stddev"),
    )


def _clip_with_joins(level_counts: DataFrame, max_deviations: float) -> DataFrame:
    """Sigma-clip all areas together, one distributed pass at a time, until convergence."""
    value = col("value")
    frequency = col("frequency")
    mean = col("baseline_signal")
    stddev = col("baseline_stddev")
    previous_count = level_counts.count()
    while True:
        means = level_counts.groupBy(*AREA_KEYS).agg(
            (F.sum(value * frequency) / F.sum(frequency)).alias("baseline_signal")
        )
        variance = try_divide(
            F.sum(F.pow(value - mean, 2) * frequency), F.sum(frequency) - 1
        )
        baselines = (
            LookupTable(means, AREA_KEYS)
            .attach(level_counts)
            .groupBy(*AREA_KEYS, "readings", "baseline_signal")
            .agg(
                F.sum(frequency).alias("kept_readings"),
                sqrt(variance).alias("baseline_stddev"),
            )
        )
        joined = LookupTable(baselines.drop("readings"), AREA_KEYS).attach(level_counts)
        inliers = joined.filter(
            _is_within_deviations(value, mean, stddev, max_deviations)
        ).select(level_counts.columns)
        level_counts = materialize(inliers)
        current_count = level_counts.count()
        if current_count == previous_count:
            return baselines
        previous_count = current_count
