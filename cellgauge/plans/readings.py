"""Batch queries on ``network_metrics``: typed readings, including duplicate deliveries."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cellgauge.jobs.weekly_kpis import merge_increment, read_weekly_kpis
from cellgauge.models.anomalies import find_anomalies
from cellgauge.models.baselines import area_adjusted_signal, compute_clipped_baselines
from cellgauge.models.clusters import cluster_areas
from cellgauge.models.disconnect_risk import score_later_readings
from cellgauge.models.forecast import forecast_signal
from cellgauge.models.incidents import find_incidents
from cellgauge.operators import charts, kpis, trends
from cellgauge.plans import duck
from cellgauge.schema import READING_FIELD_MAPPING
from cellgauge.sources.tables import load_table
from cellgauge.workspace import new_scratch_path


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "network_metrics")


def _utc_midnight(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def kpi_avg_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean GPS precision per operator without deduplicating readings."""
    return kpis.avg_precision(_load_readings(spark, data_dir), READING_FIELD_MAPPING)


KPI_AVG_PRECISION_SQL = f"""
SELECT operator, avg({duck.finite_or_null("gps_precision")}) AS avg_gps_precision
FROM network_metrics GROUP BY operator
"""


def kpi_time_region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operator KPIs for region 08 in the week starting 12 May 2025."""
    week_bounds = _utc_midnight("2025-05-12"), _utc_midnight("2025-05-19")
    return kpis.regional_kpis(
        _load_readings(spark, data_dir), *week_bounds, region="08"
    )


KPI_TIME_REGION_FILTER_SQL = f"""
SELECT operator, count(*) AS readings, count(DISTINCT postal_code) AS postal_codes,
       {duck.READING_KPIS}
FROM {duck.READINGS}
WHERE {duck.to_utc_timestamp("measured_at")}::DATE BETWEEN '2025-05-12' AND '2025-05-18'
  AND postal_code LIKE '08%'
GROUP BY operator
"""


def kpi_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly KPIs in three incremental batches and return the resulting table."""
    readings_df = _load_readings(spark, data_dir)
    table_path = new_scratch_path(spark, "weekly-kpis")
    for start, end in pairwise(
        [None, _utc_midnight("2025-05-15"), _utc_midnight("2025-05-22"), None]
    ):
        merge_increment(readings_df, table_path, start, end)
    return read_weekly_kpis(spark, table_path)


KPI_INCREMENTAL_UPSERT_SQL = f"""
SELECT date_trunc('week', {duck.to_utc_timestamp("measured_at")})::DATE AS week_start, operator, postal_code,
       count(*) AS readings, {duck.READING_KPIS}
FROM {duck.READINGS} WHERE measured_at IS NOT NULL GROUP BY ALL
"""


def signal_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean signal per operator, with a 24-hour rolling mean and a one-day lag."""
    return trends.hourly_trend(_load_readings(spark, data_dir))


SIGNAL_HOURLY_TREND_SQL = f"""
WITH hours AS (
    SELECT operator, {duck.time_bucket("measured_at", 3600)} AS hour_start, count(*) AS readings,
           avg(signal_strength) AS avg_signal
    FROM {duck.READINGS} WHERE measured_at IS NOT NULL AND signal_strength IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT sum(avg_signal * readings) / sum(readings) FROM hours
        WHERE operator IS NOT DISTINCT FROM now.operator
          AND hour_start BETWEEN now.hour_start - INTERVAL 23 HOUR AND now.hour_start
       ) AS avg_signal_24h,
       (SELECT avg_signal FROM hours
        WHERE operator IS NOT DISTINCT FROM now.operator
          AND hour_start = now.hour_start - INTERVAL 24 HOUR
       ) AS previous_day_signal
FROM hours AS now
"""


def signal_precision_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin signal and GPS precision into a density grid per operator for a scatter plot."""
    return charts.scatter_grid(_load_readings(spark, data_dir))


SIGNAL_PRECISION_SCATTER_SQL = f"""
SELECT operator, (floor(signal_strength / 5) * 5)::BIGINT AS signal_from,
       (floor(floor(gps_precision) / 5) * 5)::BIGINT AS precision_from, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY operator) AS operator_share
FROM {duck.READINGS} WHERE signal_strength IS NOT NULL AND isfinite(gps_precision) GROUP BY 1, 2, 3
"""


def chart_sample_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 500 readings per operator."""
    return charts.sample_per_operator(_load_readings(spark, data_dir))


def signal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signal outliers per operator and postal code using median absolute deviation."""
    return find_anomalies(_load_readings(spark, data_dir))


SIGNAL_ANOMALIES_SQL = f"""
SELECT *, median(abs(signal_strength - median_signal)) OVER area AS median_deviation
FROM (
    SELECT reading_id, operator, postal_code, signal_strength,
           median(signal_strength) OVER (PARTITION BY operator, postal_code) AS median_signal
    FROM {duck.READINGS}
    WHERE operator IS NOT NULL AND postal_code IS NOT NULL AND signal_strength IS NOT NULL
)
WINDOW area AS (PARTITION BY operator, postal_code)
QUALIFY count(*) OVER area >= 10 AND median_deviation > 0
    AND abs(signal_strength - median_signal) > 5 * median_deviation
"""


def signal_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline signal per operator and postal code, removing outliers until convergence."""
    return compute_clipped_baselines(_load_readings(spark, data_dir))


def area_adjusted_operator_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signal per operator, controlling for area so operators are comparable."""
    return area_adjusted_signal(_load_readings(spark, data_dir))


def area_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal codes into four clusters by network quality."""
    return cluster_areas(_load_readings(spark, data_dir))


AREA_FEATURES_SQL = f"""
SELECT postal_code, avg(signal_strength) AS avg_signal, avg(gps_precision) AS avg_precision,
       avg(({duck.is_disconnected("network_status")})::INT) AS disconnected_share
FROM {duck.READINGS}
WHERE postal_code IS NOT NULL AND signal_strength IS NOT NULL AND network_status IS NOT NULL
  AND isfinite(gps_precision)
GROUP BY postal_code HAVING count(*) >= 5
"""


def disconnect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score disconnection risk for readings from 26 May 2025 onward, training on earlier ones."""
    return score_later_readings(
        _load_readings(spark, data_dir), _utc_midnight("2025-05-26")
    )


def signal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each operator's signal for the next 24 hours."""
    return forecast_signal(_load_readings(spark, data_dir))


def signal_incident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect network incidents per operator and region, with duration, extent and severity."""
    return find_incidents(_load_readings(spark, data_dir))
