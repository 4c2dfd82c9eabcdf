"""Streaming jobs that maintain one current row per key, in both the output table and their state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import parse_measure
from cellgauge.operators.records import with_parsed_record
from cellgauge.schema import AREA_KEYS, LOG_FIELD_MAPPING, READING_FIELD_MAPPING
from cellgauge.sources.merge_table import MergeTable, upsert_by_key
from cellgauge.streaming.runner import Run

# Keys are hashed into this many partitions; a merge rewrites those whose keys changed.
NUM_BUCKETS = 4


def start_operator_kpis(records: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Maintain each operator's record-weighted running means from log or reading records."""
    signal_fields = (LOG_FIELD_MAPPING.signal, READING_FIELD_MAPPING.signal)
    precision_fields = (LOG_FIELD_MAPPING.precision, READING_FIELD_MAPPING.precision)

    def coalesce_measures(field_names: tuple[str, ...]) -> Column:
        return coalesce(*(parse_measure(col("record")[name]) for name in field_names))

    has_measurement = coalesce("signal", "precision").isNotNull()
    kpis_df = (
        with_parsed_record(records, ["operator", *signal_fields, *precision_fields])
        .select(
            "arrived_at",
            "record.operator",
            coalesce_measures(signal_fields).alias("signal"),
            coalesce_measures(precision_fields).alias("precision"),
        )
        .groupBy("operator")
        .agg(
            count("signal").alias("signal_count"),
            count("precision").alias("precision_count"),
            avg("signal").alias("avg_signal_strength"),
            avg("precision").alias("avg_gps_precision"),
            F.max(when(has_measurement, col("arrived_at"))).alias("last_arrived_at"),
        )
        .filter(not_null("last_arrived_at"))
    )
    return _start_streaming_upsert(
        kpis_df, ["operator"], _operator_table(records.sparkSession, table), run
    )


def read_operator_kpis(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by :func:`start_operator_kpis`."""
    return _operator_table(spark, table).read().drop("bucket")


def start_latest_status(readings: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Maintain the latest reading per operator and area; an older reading never replaces it."""
    latest_reading = F.max(
        struct("measured_at", "reading_id", "network_status", "signal_strength")
    )
    latest_df = (
        readings.filter(not_null("measured_at", *AREA_KEYS, "network_status"))
        .groupBy(*AREA_KEYS)
        .agg(latest_reading.alias("newest"))
        .select(*AREA_KEYS, "newest.*")
    )
    return _start_streaming_upsert(
        latest_df, list(AREA_KEYS), _status_table(readings.sparkSession, table), run
    )


def read_latest_status(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by :func:`start_latest_status`."""
    return _status_table(spark, table).read().drop("bucket")


def _start_streaming_upsert(
    df: DataFrame, keys: list[str], table: MergeTable, run: Run
) -> StreamingQuery:
    bucket = pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")
    return run.merge_into(
        df.withColumn("bucket", bucket),
        table,
        upsert_by_key(keys),
        # Repartition because Spark fails to cache a micro-batch that retains a sort aggregate's ordering.
        lambda batch_df: batch_df.repartition(*keys),
    )


def _operator_table(spark: SparkSession, path: str) -> MergeTable:
    schema = (
        "operator string, signal_count bigint, precision_count bigint, avg_signal_strength double, "
        "avg_gps_precision double, last_arrived_at timestamp, bucket int"
    )
    return MergeTable(spark, path, schema, "bucket")


def _status_table(spark: SparkSession, path: str) -> MergeTable:
    schema = (
        "operator string, postal_code string, reading_id bigint, measured_at timestamp, "
        "network_status string, signal_strength bigint, bucket int"
    )
    return MergeTable(spark, path, schema, "bucket")
