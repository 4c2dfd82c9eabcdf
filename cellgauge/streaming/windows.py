"""Streaming KPIs per five-minute window.

Input can be arbitrarily out of order, so any watermark would drop late data. Window aggregates
are therefore stored in the output table instead of Spark's state store: each micro-batch is
aggregated and merged into the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.time import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from cellgauge.operators.kpis import status_counts
from cellgauge.operators.records import parse_non_empty_records
from cellgauge.operators.totals import (
    TOTALS_SCHEMA,
    merge_totals_exprs,
    aggregate_kpi_totals,
    reading_kpi_exprs,
)
from cellgauge.schema import READING_SCHEMA, READING_FIELD_MAPPING
from cellgauge.sources.merge_table import MergeTable, aggregate_by_key
from cellgauge.sources.tables import read_table
from cellgauge.streaming.deliveries import for_each_deduplicated_batch
from cellgauge.streaming.runner import Run, append_batch

WINDOW_SECONDS = 5 * MINUTE


def start_status_counts(records: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Count records by postal code and status per arrival-time window."""
    statuses_df = parse_non_empty_records(records, ["postal_code", "status"]).select(
        time_bucket_start(col("arrived_at"), WINDOW_SECONDS).alias("window_start"),
        "record.*",
    )
    epoch_hour = time_bucket_index(col("window_start"), HOUR)
    sum_counts = aggregate_by_key(
        ["epoch_hour", "window_start", "postal_code", "status"],
        [F.sum("status_count").alias("status_count")],
    )
    return run.merge_into(
        statuses_df,
        _status_table(records.sparkSession, table),
        sum_counts,
        lambda df: status_counts(df, per=["window_start"]).withColumn(
            "epoch_hour", epoch_hour
        ),
    )


def read_status_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the counts written by :func:`start_status_counts`."""
    return _status_table(spark, table).read().drop("epoch_hour")


def start_event_time_kpis(
    readings: DataFrame,
    table: str,
    quarantine_path: str,
    run: Run,
    max_delay_seconds: int = HOUR,
) -> StreamingQuery:
    """Maintain operator KPIs per event-time (``measured_at``) window.

    Readings with no event time, or received more than ``max_delay_seconds`` after it, are written
    to ``quarantine_path`` with a ``reason``. Lateness depends only on the reading's own two
    timestamps, so a slow or restarted job does not quarantine additional readings.
    """
    kpi_table = _kpi_table(readings.sparkSession, table)
    keys = ["day", "window_start", "operator"]
    measured_at = col("measured_at")
    delay = seconds_between(measured_at, col("received_at"))
    reason = when(measured_at.isNull(), "undated").when(
        delay > max_delay_seconds, "late"
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_batch(
            batch_df.filter(col("reason").isNotNull()), quarantine_path, batch_name
        )
        on_time_df = batch_df.filter(col("reason").isNull()).withColumns(
            {
                "day": utc_date(measured_at),
                "window_start": time_bucket_start(measured_at, WINDOW_SECONDS),
            }
        )
        kpi_table.merge(
            batch_name,
            aggregate_kpi_totals(on_time_df, keys, READING_FIELD_MAPPING),
            aggregate_by_key(keys, merge_totals_exprs()),
        )

    tagged_df = readings.withColumn("reason", reason)
    return for_each_deduplicated_batch(tagged_df, tagged_df.columns, process_batch, run)


def read_event_time_kpis(spark: SparkSession, table: str) -> DataFrame:
    """Read the KPIs maintained by :func:`start_event_time_kpis`."""
    return (
        _kpi_table(spark, table)
        .read()
        .select("window_start", "operator", *reading_kpi_exprs())
    )


def read_quarantined_readings(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Return the readings quarantined by :func:`start_event_time_kpis`, with their ``reason``."""
    return read_table(spark, quarantine_path, f"{READING_SCHEMA}, reason string")


def _status_table(spark: SparkSession, path: str) -> MergeTable:
    schema = (
        "window_start timestamp, postal_code string, status string, status_count bigint, "
        "epoch_hour bigint"
    )
    return MergeTable(spark, path, schema, "epoch_hour")


def _kpi_table(spark: SparkSession, path: str) -> MergeTable:
    schema = f"window_start timestamp, operator string, {TOTALS_SCHEMA}, day date"
    return MergeTable(spark, path, schema, "day")
