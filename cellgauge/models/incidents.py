"""Unsupervised detection of network incidents: periods of signal far below a learned baseline.

The baseline is a carrier's median signal level in an area plus its daily seasonality in the region.
Sparse areas and hours fall back on region- and carrier-level estimates. The model is fitted twice,
the second time excluding the cells flagged by the first, so incidents do not bias their own
baseline. Readings are pre-aggregated into cells (carrier, area and five-minute bucket), so the
cost of later stages does not grow with the number of readings.

Sliding windows of each area and each region are tested on all their readings. The threshold is
Bonferroni-corrected for the number of windows, so false positives do not increase with table size.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    greatest,
    lit,
    median,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import is_plausible_signal
from cellgauge.functions.text import (
    is_disconnected,
    is_missing,
    mended_postal_code,
    normalize_name,
)
from cellgauge.functions.time import (
    MINUTE,
    seconds_between,
    time_bucket_index,
    utc_hour,
)
from cellgauge.operators.cleaning import deduplicate_readings
from cellgauge.operators.episodes import with_episode
from cellgauge.operators.joins import LookupTable
from cellgauge.schema import AREA_KEYS
from cellgauge.workspace import materialize

CELL_SECONDS = 5 * MINUTE

_REGION_KEYS = ("operator", "region")
_REGION_AREA_KEYS = (*_REGION_KEYS, "postal_code")
# Sliding window lengths to test, in cells.
_WINDOW_CELLS = (1, 4, 16)
_REGION_HOUR_KEYS = (*_REGION_KEYS, "hour_of_day")
# Minimum hours of data to estimate an area or region level; fewer could all be in an incident.
_HOURS_FOR_LEVEL = 5
# Number of readings at which a seasonality estimate has the same weight as its broader prior.
_CYCLE_PRIOR = 50
# Prior standard deviation of a carrier's signal, in dB, until its own readings outweigh it.
_INITIAL_NOISE_ESTIMATE = 5.0
_NOISE_PRIOR = 20


def find_incidents(
    readings: DataFrame,
    min_drop: float = 6,
    false_alarm_rate: float = 0.01,
    min_readings: int = 3,
    gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Return one row per incident of a carrier in a region, with its duration, extent and severity.

    A window is significant if its mean is at least ``min_drop`` dB below the baseline and noise
    alone would reach its z-score anywhere in the table only with probability ``false_alarm_rate``.
    Significant windows are merged across gaps of up to ``gap_seconds``, and an incident needs at
    least ``min_readings`` readings. Carrier names are mapped to their most frequent spelling.
    """
    cells = materialize(_aggregate_cells(readings))
    count = col("readings")
    num_tests = 2 * len(_WINDOW_CELLS) * max(cells.count(), 1)
    min_z_score = -NormalDist().inv_cdf(false_alarm_rate / num_tests)

    def flag_degraded_cells(training_df: DataFrame) -> DataFrame:
        flagged_df = _with_baseline(cells, training_df).withColumn("weak", lit(False))
        # Exclude degraded areas from the region test, so one area cannot flag the whole region.
        for keys in (_REGION_AREA_KEYS, _REGION_KEYS):
            buckets = _find_degraded_buckets(
                flagged_df.filter("NOT weak"), keys, min_drop, min_z_score, gap_seconds
            )
            flagged_df = flagged_df.join(materialize(buckets), [*keys, "slot"], "left")
            flagged_df = flagged_df.withColumn("weak", coalesce("found", "weak")).drop(
                "found"
            )
        return flagged_df

    degraded_df = flag_degraded_cells(
        flag_degraded_cells(cells).filter("NOT weak").select(cells.columns)
    ).filter("weak")
    incidents = (
        with_episode(degraded_df, _REGION_KEYS, gap_seconds)
        .groupBy(*_REGION_KEYS, "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            count_distinct("postal_code").alias("postal_codes"),
            F.sum(count).alias("readings"),
            (F.sum("disconnected") / F.sum(count)).alias("disconnected_share"),
            (F.sum("signal_sum") / F.sum(count)).alias("avg_signal"),
            (F.sum(col("normal") * count) / F.sum(count)).alias("normal_signal"),
            F.max("noise").alias("noise"),
        )
    )
    duration = seconds_between(col("started_at"), col("ended_at"))
    signal_drop = col("normal_signal") - col("avg_signal")
    return incidents.select(
        *_REGION_KEYS,
        "started_at",
        "ended_at",
        (duration / MINUTE).alias("duration_minutes"),
        "postal_codes",
        "readings",
        "disconnected_share",
        "avg_signal",
        "normal_signal",
        signal_drop.alias("signal_drop"),
        (signal_drop * sqrt(count) / col("noise")).alias("score"),
    ).filter(count >= min_readings)


def _find_degraded_buckets(
    cells: DataFrame,
    keys: Sequence[str],
    min_drop: float,
    min_z_score: float,
    gap_seconds: int,
) -> DataFrame:
    """Return the significantly degraded time buckets per area or region, flagged as ``found``."""
    count = col("readings")
    shortfall = col("shortfall")
    bucket = col("slot")
    buckets = cells.groupBy(*keys, bucket).agg(
        F.sum(col("normal") * count - col("signal_sum")).alias("shortfall"),
        F.sum(count).alias("readings"),
        F.max("noise").alias("noise"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    time_window = Window.partitionBy(*keys).orderBy(bucket)
    test_exprs, best_result_exprs = {}, []
    for length in _WINDOW_CELLS:
        window = time_window.rangeBetween(1 - length, 0)
        signal_drop = F.sum(shortfall).over(window) / F.sum(count).over(window)
        z_score = signal_drop * sqrt(F.sum(count).over(window)) / col("noise")
        result = struct(z_score.alias("score"), signal_drop.alias("drop"))
        test_exprs[f"test{length}"] = when(
            (signal_drop >= min_drop) & (z_score >= min_z_score), result
        )
        best_result_exprs.append(
            F.max(f"test{length}").over(time_window.rangeBetween(0, length - 1))
        )
    scored_df = buckets.withColumns(test_exprs).withColumn(
        "best", greatest(*best_result_exprs)
    )
    episodes = with_episode(scored_df.filter(not_null("best")), keys, gap_seconds)

    # Long windows extend past an incident, so trim each episode to the contiguous buckets whose
    # shortfall most exceeds half the drop of its top-scoring window (maximum subarray).
    episode_window = Window.partitionBy(*keys, "episode")
    running_window = episode_window.orderBy(bucket)
    excess = col("excess")
    prefix_sum = col("total")
    min_prefix = col("low")
    subarray = struct(
        prefix_sum - min_prefix["before"],
        min_prefix["slot"].alias("first"),
        bucket.alias("last"),
    )
    return (
        episodes.withColumn(
            "excess", shortfall - count * F.max("best").over(episode_window)["drop"] / 2
        )
        .withColumn("total", F.sum(excess).over(running_window))
        .withColumn(
            "low",
            F.min(struct((prefix_sum - excess).alias("before"), bucket)).over(
                running_window
            ),
        )
        .withColumn("run", F.max(subarray).over(episode_window))
        .filter(bucket.between(col("run.first"), col("run.last")))
        .select(*keys, bucket, lit(True).alias("found"))
    )


def _canonicalize_operator_names(readings: DataFrame) -> DataFrame:
    spellings = readings.groupBy("operator").count()
    spellings = spellings.withColumn("key", normalize_name(col("operator")))
    canonical_name = first("operator").over(
        Window.partitionBy("key").orderBy(desc("count"), "operator")
    )
    name_lookup = LookupTable(
        spellings.select("operator", canonical_name.alias("usual")), ["operator"]
    )
    return name_lookup.attach(readings).withColumn("operator", col("usual"))


def _aggregate_cells(readings: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated readings per carrier, area and time bucket."""
    signal = col("signal_strength")
    measured_at = col("measured_at")
    valid_df = readings.withColumn(
        "postal_code", mended_postal_code(col("postal_code"))
    ).filter(
        not_null("measured_at", "postal_code")
        & ~is_missing(col("operator"))
        & is_plausible_signal(signal)
    )
    disconnected = is_disconnected(col("network_status")).alias("down")
    return (
        deduplicate_readings(
            _canonicalize_operator_names(valid_df),
            *AREA_KEYS,
            measured_at,
            signal,
            disconnected,
        )
        .groupBy(*AREA_KEYS, time_bucket_index(measured_at, CELL_SECONDS).alias("slot"))
        .agg(
            F.min(measured_at).alias("first_at"),
            F.max(measured_at).alias("last_at"),
            F.count("*").alias("readings"),
            count_if("down").alias("disconnected"),
            F.sum(signal).alias("signal_sum"),
            F.sum(signal * signal).alias("signal_squares"),
        )
        .withColumns(
            {
                "region": substring("postal_code", 1, 2),
                "hour_of_day": utc_hour(col("first_at")),
            }
        )
    )


def _with_baseline(cells: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the baseline signal (``normal``) and per-carrier ``noise``, fitted on ``training_df``."""
    sum_cols = ["readings", "signal_sum", "signal_squares"]
    # Keep areas and hours without training data, at zero weight, so they get the broader estimate.
    weighted_df = training_df.unionByName(
        cells.withColumns(dict.fromkeys(sum_cols, lit(0)))
    )
    keys = [*_REGION_HOUR_KEYS, "postal_code"]
    hourly_totals = weighted_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    count = col("readings")
    signal_sum = col("signal_sum")

    def median_level(
        partition_keys: Sequence[str], min_hours: int = _HOURS_FOR_LEVEL
    ) -> Column:
        window = Window.partitionBy(*partition_keys)
        mean = try_divide(signal_sum, count)
        return when(F.count(mean).over(window) >= min_hours, median(mean).over(window))

    def smoothed_mean(
        total: Column, partition_keys: Sequence[str], prior: Column, prior_weight: int
    ) -> Column:
        window = Window.partitionBy(*partition_keys)
        return try_divide(
            F.sum(total).over(window) + prior * prior_weight,
            F.sum(count).over(window) + prior_weight,
        )

    level = col("level")
    seasonality = col("cycle")
    baseline = col("normal")
    level_estimates = [
        median_level((*_REGION_KEYS, "postal_code")),
        median_level(_REGION_KEYS),
        median_level(["operator"], 1),
    ]
    residual = signal_sum - level * count
    squared_errors = (
        col("signal_squares") - 2 * baseline * signal_sum + count * baseline * baseline
    )
    model = (
        hourly_totals.withColumn("level", coalesce(*level_estimates))
        .withColumn(
            "cycle",
            smoothed_mean(
                residual, ["operator", "hour_of_day"], lit(0.0), _CYCLE_PRIOR
            ),
        )
        .withColumn(
            "normal",
            level
            + smoothed_mean(residual, _REGION_HOUR_KEYS, seasonality, _CYCLE_PRIOR),
        )
        .withColumn(
            "noise",
            sqrt(
                smoothed_mean(
                    squared_errors,
                    ["operator"],
                    lit(_INITIAL_NOISE_ESTIMATE**2),
                    _NOISE_PRIOR,
                )
            ),
        )
    )
    return LookupTable(model.select(*keys, "normal", "noise"), keys).attach(cells)
