"""Streaming queries on ``network_metrics``, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from cellgauge.plans import duck
from cellgauge.plans.catch_up import prepare_catch_up
from cellgauge.sources import files
from cellgauge.sources.tables import load_table
from cellgauge.streaming import alerts, live_tables, windows
from cellgauge.streaming.runner import follow_readings

_TABLE = "network_metrics"
_LOCATED = f"""(
    SELECT * REPLACE ({duck.to_utc_timestamp("measured_at")} AS measured_at) FROM {duck.READINGS}
    WHERE measured_at IS NOT NULL AND operator IS NOT NULL AND postal_code IS NOT NULL
)"""


def stream_event_time_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operator KPIs per 5-minute event-time window, excluding readings over 1 hour late."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "event-time-kpis")
    stream_df = follow_readings(spark, job.source)
    quarantine_path = files.join(job.folder, "set-aside")
    windows.start_event_time_kpis(
        stream_df, job.output, quarantine_path, job.run
    ).awaitTermination()
    return windows.read_event_time_kpis(spark, job.output)


STREAM_EVENT_TIME_KPIS_SQL = f"""
SELECT {duck.time_bucket("measured_at", 300)} AS window_start, operator, count(*) AS readings,
       {duck.READING_KPIS}
FROM {duck.READINGS} WHERE epoch_us(received_at) - epoch_us(measured_at) <= 3600000000 GROUP BY ALL
"""


def stream_latest_area_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null network status per operator and postal code."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "latest-status")
    stream_df = follow_readings(spark, job.source)
    live_tables.start_latest_status(stream_df, job.output, job.run).awaitTermination()
    return live_tables.read_latest_status(spark, job.output)


STREAM_LATEST_AREA_STATUS_SQL = f"""
SELECT operator, postal_code, reading_id, measured_at, network_status, signal_strength
FROM {_LOCATED} WHERE network_status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY operator, postal_code ORDER BY measured_at DESC, reading_id DESC
) = 1
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute sliding windows with mean signal below -100 dBm, per operator and area."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "threshold-alerts")
    stream_df = follow_readings(spark, job.source)
    alerts.start_threshold_alerts(
        stream_df, job.output, job.run, threshold=-100
    ).awaitTermination()
    return alerts.read_alerts(spark, job.output)


STREAM_THRESHOLD_ALERTS_SQL = f"""
SELECT {duck.time_bucket("measured_at", 300)} - to_minutes(back) AS window_start, operator, postal_code,
       count(*) AS readings, avg(signal_strength) AS avg_signal, min(signal_strength) AS min_signal
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {_LOCATED} WHERE signal_strength IS NOT NULL)
GROUP BY ALL HAVING readings >= 3 AND avg_signal < -100
"""


def stream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disconnected readings joined into outage episodes per carrier and postal code."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "outages")
    stream_df = follow_readings(spark, job.source)
    alerts.start_outage_episodes(stream_df, job.output, job.run).awaitTermination()
    return alerts.read_outage_episodes(spark, job.output)


STREAM_OUTAGE_EPISODES_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(measured_at) - lag(epoch_us(measured_at)) OVER (
        PARTITION BY operator, postal_code ORDER BY measured_at
    ) AS gap
    FROM {_LOCATED} WHERE {duck.is_disconnected("network_status")}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (
        PARTITION BY operator, postal_code ORDER BY measured_at
    ) AS episode
    FROM gaps
)
SELECT operator, postal_code, min(measured_at) AS first_at, max(measured_at) AS last_at,
       count(*) AS readings, min(signal_strength) AS min_signal
FROM numbered GROUP BY operator, postal_code, episode
"""


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than 10 dB below the lake's mean for their operator and area."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "deviations")
    stream_df = follow_readings(spark, job.source)
    lake_df = load_table(spark, data_dir, "kpi_lake")
    alerts.start_baseline_deviations(
        stream_df, lake_df, job.output, job.run
    ).awaitTermination()
    return alerts.read_baseline_deviations(spark, job.output)


STREAM_BASELINE_DEVIATION_SQL = f"""
SELECT reading_id, operator, postal_code, {duck.to_utc_timestamp("measured_at")} AS measured_at,
       signal_strength, baseline_signal, baseline_values
FROM {duck.READINGS} JOIN (
    SELECT operator, postal_code, avg(avg_signal) AS baseline_signal, count(*) AS baseline_values
    FROM kpi_lake WHERE isfinite(avg_signal) GROUP BY ALL
) USING (operator, postal_code)
WHERE round(baseline_signal - signal_strength, 6) > 10
"""
