"""Streaming alert jobs for weak-signal windows, outages and deviations from the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sequence, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import is_finite
from cellgauge.functions.text import is_disconnected
from cellgauge.functions.time import MINUTE, time_bucket_index, utc_date
from cellgauge.operators.episodes import with_episode
from cellgauge.operators.joins import LookupTable, null_safe_join
from cellgauge.schema import AREA_KEYS
from cellgauge.sources import files
from cellgauge.sources.merge_table import MergeTable, aggregate_by_key, upsert_by_key
from cellgauge.sources.tables import read_table
from cellgauge.streaming.deliveries import for_each_deduplicated_batch
from cellgauge.streaming.runner import Run, append_batch

OUTAGE_GAP_SECONDS = 10 * MINUTE

_SLOT_SECONDS = 5 * MINUTE
_SLOTS_PER_WINDOW = 3
_ALERT_KEYS = ("window_start", *AREA_KEYS)
_AREA_SCHEMA = "operator string, postal_code string"
_ALERT_SCHEMA = (
    f"window_start timestamp, {_AREA_SCHEMA}, readings bigint, avg_signal double, min_signal bigint, "
    "cleared boolean, day date"
)
_SLOT_SCHEMA = f"slot bigint, {_AREA_SCHEMA}, readings bigint, signal_sum double, min_signal bigint, day date"
_OUTAGE_SCHEMA = f"{_AREA_SCHEMA}, first_at timestamp, last_at timestamp, readings bigint, min_signal bigint"
_DEVIATION_SCHEMA = (
    f"reading_id bigint, {_AREA_SCHEMA}, measured_at timestamp, signal_strength bigint, "
    "baseline_signal double, baseline_values bigint"
)


def start_threshold_alerts(
    readings: DataFrame,
    alerts: str,
    run: Run,
    threshold: float = -100,
    min_readings: int = 3,
) -> StreamingQuery:
    """Alert when an area's mean signal is below ``threshold`` in a 15-minute sliding window.

    Windows slide every 5 minutes. Late readings are never dropped: they are merged into stored
    five-minute totals, and the affected windows are re-evaluated. The ``alerts`` table has one row
    for each window that was ever below the threshold, marked ``cleared`` if late readings have
    raised its mean to the threshold or above.
    """
    slot = col("slot")
    reading_count = col("readings")
    max_offset = _SLOTS_PER_WINDOW - 1
    slot_start = timestamp_seconds(slot * _SLOT_SECONDS)
    keys = ["slot", *AREA_KEYS]
    agg_exprs = [F.sum(name).alias(name) for name in ("readings", "signal_sum")]
    agg_exprs.append(F.min("min_signal").alias("min_signal"))

    def explode_slots(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
        exploded_df = df.withColumn(
            "slot", explode(sequence(slot + start_offset, slot + end_offset))
        )
        return exploded_df.withColumn("day", utc_date(slot_start))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        table = MergeTable(spark, files.join(run.folder, "slots"), _SLOT_SCHEMA, "day")
        changes_df = batch_df.groupBy(
            time_bucket_index(col("measured_at"), _SLOT_SECONDS).alias("slot"),
            *AREA_KEYS,
        ).agg(
            count("*").alias("readings"),
            F.sum(col("signal_strength").cast("double")).alias("signal_sum"),
            F.min("signal_strength").alias("min_signal"),
        )
        changes_df = changes_df.withColumn("day", utc_date(slot_start))
        table.merge(batch_name, changes_df, aggregate_by_key(["day", *keys], agg_exprs))

        slot_totals_df = table.partitions_of(
            explode_slots(changes_df, -max_offset, max_offset)
        )
        affected_df = explode_slots(slot_totals_df, -max_offset, 0).join(
            explode_slots(changes_df, -max_offset, 0), keys, "left_semi"
        )
        avg_signal = col("signal_sum") / reading_count
        is_weak = (reading_count >= min_readings) & (avg_signal < threshold)
        windows = (
            affected_df.groupBy("day", *keys)
            .agg(*agg_exprs)
            .withColumns(
                {
                    "window_start": slot_start,
                    "avg_signal": avg_signal,
                    "cleared": ~is_weak,
                }
            )
            .drop("slot", "signal_sum")
        )
        _alert_table(spark, alerts).merge(batch_name, windows, _merge_alerts)

    fields = ["measured_at", *AREA_KEYS, "signal_strength"]
    return for_each_deduplicated_batch(
        readings.filter(not_null(*fields)), fields, process_batch, run
    )


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Read the active (uncleared) alerts written by :func:`start_threshold_alerts`."""
    return (
        _alert_table(spark, alerts)
        .read()
        .filter(~col("cleared"))
        .drop("cleared", "day")
    )


def start_outage_episodes(readings: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Sessionize each area's disconnected readings into episodes with gaps of at most ten minutes.

    Stored episodes are split at midnight, so a late reading rewrites only its own day partition.
    """
    keys = ["day", *AREA_KEYS]
    measured_at = col("measured_at")

    def build_episodes(batch_df: DataFrame) -> DataFrame:
        # Buckets are as long as the maximum gap, so readings in one bucket always share an episode.
        by_bucket = batch_df.groupBy(
            utc_date(measured_at).alias("day"),
            *AREA_KEYS,
            time_bucket_index(measured_at, OUTAGE_GAP_SECONDS),
        )
        intervals_df = by_bucket.agg(
            F.min(measured_at).alias("first_at"),
            F.max(measured_at).alias("last_at"),
            count("*").alias("readings"),
            F.min("signal_strength").alias("min_signal"),
        )
        return _merge_outage_intervals(intervals_df, keys)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        episode_table = MergeTable(
            batch_df.sparkSession, table, f"{_OUTAGE_SCHEMA}, day date", "day"
        )
        episode_table.merge(
            batch_name,
            build_episodes(batch_df),
            lambda old, new: _merge_outage_intervals(old.unionByName(new), keys),
        )

    disconnected_df = readings.filter(
        not_null("measured_at", *AREA_KEYS) & is_disconnected(col("network_status"))
    )
    fields = ["measured_at", *AREA_KEYS, "signal_strength"]
    return for_each_deduplicated_batch(disconnected_df, fields, process_batch, run)


def read_outage_episodes(spark: SparkSession, table: str) -> DataFrame:
    """Read open and closed episodes from :func:`start_outage_episodes`, merged across midnight."""
    return _merge_outage_intervals(
        read_table(spark, table, _OUTAGE_SCHEMA), list(AREA_KEYS)
    )


def start_baseline_deviations(
    readings: DataFrame, lake_df: DataFrame, table: str, run: Run, margin_db: float = 10
) -> StreamingQuery:
    """Append readings more than ``margin_db`` dB below their area's mean signal in ``lake_df``.

    Baselines are computed once, when the job starts. Only the IDs of flagged readings are kept
    in the deduplication state.
    """
    baseline_df = (
        lake_df.filter(not_null(*AREA_KEYS) & is_finite(col("avg_signal")))
        .groupBy(*AREA_KEYS)
        .agg(
            avg("avg_signal").alias("baseline_signal"),
            count("*").alias("baseline_values"),
        )
    )
    signal_drop = col("baseline_signal") - col("signal_strength")
    deviations_df = (
        LookupTable(baseline_df, AREA_KEYS)
        .attach(readings)
        .filter(F.round(signal_drop, 6) > margin_db)
    )
    fields = [
        *AREA_KEYS,
        "measured_at",
        "signal_strength",
        "baseline_signal",
        "baseline_values",
    ]
    return for_each_deduplicated_batch(
        deviations_df,
        fields,
        lambda batch_df, batch_name: append_batch(batch_df, table, batch_name),
        run,
    )


def read_baseline_deviations(spark: SparkSession, table: str) -> DataFrame:
    """Read the deviations written by :func:`start_baseline_deviations`."""
    return read_table(spark, table, _DEVIATION_SCHEMA)


def _alert_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, _ALERT_SCHEMA, "day")


def _merge_alerts(stored: DataFrame, windows: DataFrame) -> DataFrame:
    """Upsert all weak-signal windows, and other windows only if they clear an existing alert."""
    is_cleared = col("cleared")
    cleared_df = null_safe_join(
        windows.filter(is_cleared), stored, _ALERT_KEYS, "left_semi"
    )
    return upsert_by_key(_ALERT_KEYS)(
        stored, windows.filter(~is_cleared).unionByName(cleared_df)
    )


def _merge_outage_intervals(intervals_df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        with_episode(intervals_df, keys, OUTAGE_GAP_SECONDS)
        .groupBy(*keys, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.min("min_signal").alias("min_signal"),
        )
        .drop("episode")
    )
