"""Weekly KPI table, updated incrementally by merging newly received readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellgauge.functions.time import week_start
from cellgauge.operators.cleaning import deduplicate_readings
from cellgauge.operators.totals import (
    TOTALS_SCHEMA,
    merge_totals_exprs,
    aggregate_kpi_totals,
    reading_kpi_exprs,
)
from cellgauge.schema import AREA_KEYS, READING_FIELD_MAPPING
from cellgauge.sources.merge_table import MergeTable, aggregate_by_key

_KEYS = ("week_start", *AREA_KEYS)
# Sentinels for unbounded intervals. They sort before and after every formatted timestamp.
_EARLIEST, _LATEST = "0", "Z"


def merge_increment(
    readings: DataFrame, table_path: str, start: datetime | None, end: datetime | None
) -> bool:
    """Merge the readings received in ``[start, end)`` into the totals of their measurement week.

    Duplicate readings share the same ``received_at``, so they fall into the same increment.
    Skips an already merged increment and returns False. Raises ValueError if the increment
    overlaps a different one that was already merged.
    """
    weekly_table = _open_merge_table(readings.sparkSession, table_path)
    lower = _format_interval_bound(start, _EARLIEST)
    upper = _format_interval_bound(end, _LATEST)
    increment_id = f"{lower}~{upper}"
    weekly_table.writes.recover()
    for merged_id in weekly_table.writes.done():
        merged_lower, merged_upper = merged_id.split("~")
        if merged_id != increment_id and merged_lower < upper and lower < merged_upper:
            raise ValueError(
                f"the increment {increment_id} overlaps {merged_id}, which is already merged"
            )

    if start:
        readings = readings.filter(col("received_at") >= lit(start))
    if end:
        readings = readings.filter(col("received_at") < lit(end))
    deduplicated = deduplicate_readings(
        readings.filter(col("measured_at").isNotNull()),
        week_start(col("measured_at")).alias("week_start"),
        *AREA_KEYS,
        "signal_strength",
        "gps_precision",
        "network_status",
    )
    return weekly_table.merge(
        increment_id,
        aggregate_kpi_totals(deduplicated, _KEYS, READING_FIELD_MAPPING),
        aggregate_by_key(_KEYS, merge_totals_exprs()),
    )


def read_weekly_kpis(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the KPIs per week, operator and postal code."""
    return (
        _open_merge_table(spark, table_path).read().select(*_KEYS, *reading_kpi_exprs())
    )


def _open_merge_table(spark: SparkSession, path: str) -> MergeTable:
    schema = f"operator string, postal_code string, {TOTALS_SCHEMA}, week_start date"
    return MergeTable(spark, path, schema, "week_start")


def _format_interval_bound(bound: datetime | None, default: str) -> str:
    return bound.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%f") if bound else default
