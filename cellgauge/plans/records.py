"""Queries on ``stream_records``: the keyed JSON records that the stream retains."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cellgauge.functions.time import (
    DAY,
    ingest_hour_start,
    padded_ingest_partition_columns,
)
from cellgauge.jobs.reading_table import load_readings, report_mean_signal
from cellgauge.jobs.stream_schema import infer_stream_schema
from cellgauge.operators import records
from cellgauge.plans import duck
from cellgauge.plans.catch_up import prepare_catch_up, estimate_task_count
from cellgauge.schema import (
    AREA_KEYS,
    INGEST_COLUMNS,
    LAKE_MEASURES,
    LOG_FIELD_MAPPING,
    READING_FIELD_MAPPING,
)
from cellgauge.sources import files
from cellgauge.sources.catalog import temporary_name
from cellgauge.sources.kpi_lake import read_kpi_lake
from cellgauge.sources.record_stream import read_records, replay_records
from cellgauge.sources.tables import load_table, write_and_reload, table_path
from cellgauge.streaming import live_tables, windows
from cellgauge.streaming import records as record_jobs
from cellgauge.streaming.kpi_job import run_kpi_job, start_kpi_lake
from cellgauge.streaming.lake_summary import read_kpi_panels, start_kpi_panels
from cellgauge.streaming.runner import follow_records, stop_between_batches
from cellgauge.workspace import new_scratch_path

_TABLE = "stream_records"


def _json_measure_sql(field: str) -> str:
    return duck.parse_measure(duck.JSON_FIELD.format(field))


def json_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payload schema, returning each field's name, type and non-null count."""
    return infer_stream_schema(
        spark, table_path(data_dir, _TABLE), new_scratch_path(spark, "schema")
    )


JSON_INFER_SCHEMA_SQL = f"""
WITH objects AS MATERIALIZED {duck.JSON_OBJECTS}
SELECT field_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_records
FROM (
    SELECT field.key AS field_name, CASE
        WHEN field.type = 'NULL' THEN NULL
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type = 'OBJECT' THEN 'struct'
        WHEN field.type IN ('ARRAY', 'BOOLEAN') THEN lower(field.type)
        WHEN field.type <> 'DOUBLE' AND try_cast(field.value AS BIGINT) IS NOT NULL THEN 'bigint'
        ELSE 'double' END AS kind
    FROM objects, json_each(payload) AS field
)
GROUP BY field_name
"""


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume and peak load for sizing the shard count and batch interval."""
    return records.hourly_throughput(load_table(spark, data_dir, _TABLE))


INGEST_THROUGHPUT_SQL = f"""
SELECT hour_start, count(*) AS record_count, sum(size)::BIGINT AS total_bytes,
       max(second_records) AS peak_second_records, max(second_bytes)::BIGINT AS peak_second_bytes,
       max(batch_records) AS peak_batch_records, 36 - count(DISTINCT batch) AS empty_batches
FROM (
    SELECT {duck.time_bucket("arrived_at", 3600)} AS hour_start, {duck.time_bucket("arrived_at", 100)} AS batch,
           {duck.time_bucket("arrived_at", 1)} AS tick, strlen(payload) + strlen(partition_key) AS size,
           count(*) OVER (PARTITION BY tick) AS second_records,
           sum(size) OVER (PARTITION BY tick) AS second_bytes,
           count(*) OVER (PARTITION BY batch) AS batch_records
    FROM stream_records
)
GROUP BY hour_start
"""


def batch_mean_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's true mean signal with the mean of batch means shown in the charts."""
    return records.batch_mean_bias(load_table(spark, data_dir, _TABLE))


BATCH_MEAN_BIAS_SQL = f"""
SELECT operator, sum(records)::BIGINT AS record_count, count(*) AS cell_count,
       sum(mean * records) / sum(records) AS true_mean, avg(mean) AS mean_of_means
FROM (
    SELECT {duck.JSON_FIELD.format("operator")} AS operator,
           {duck.JSON_FIELD.format("postal_code")}, {duck.time_bucket("arrived_at", 100)},
           count({_json_measure_sql("signal")}) AS records, avg({_json_measure_sql("signal")}) AS mean
    FROM {duck.JSON_OBJECTS} GROUP BY ALL
)
WHERE records > 0 GROUP BY operator
"""


def stream_kpis_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI streaming job over the records and return the resulting lake rows."""
    scratch_dir = new_scratch_path(spark, "kpi-lake")
    lake_path = files.join(scratch_dir, "lake")
    checkpoint_dir = files.join(scratch_dir, "checkpoints")
    run_kpi_job(
        spark, "kpis", table_path(data_dir, _TABLE), lake_path, checkpoint_dir
    ).awaitTermination()
    lake_df = read_kpi_lake(spark, lake_path).withColumns(
        padded_ingest_partition_columns()
    )
    return lake_df.select("batch_start", *AREA_KEYS, *LAKE_MEASURES, *INGEST_COLUMNS)


STREAM_KPIS_TO_LAKE_SQL = f"""
SELECT *, strftime(batch_start, '%Y') AS ingest_year, strftime(batch_start, '%m') AS ingest_month,
       strftime(batch_start, '%d') AS ingest_day, strftime(batch_start, '%H') AS ingest_hour
FROM {duck.BATCH_ROWS}
"""


def stream_restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the KPI job after one file, resume from its checkpoint and aggregate the lake by hour."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "kpis")
    stream_path = files.join(job.folder, "stream")
    lake_path = job.output
    replay_records(
        read_records(spark, job.source),
        stream_path,
        max(2, estimate_task_count(spark, job.source)),
    )
    # Use a long trigger interval so that no second micro-batch starts before the query stops.
    first_run = replace(job.run, live=True, interval_seconds=365 * DAY)
    rate_limited_df = follow_records(spark, stream_path, files_per_batch=1)
    stop_between_batches(start_kpi_lake(rate_limited_df, lake_path, first_run))
    start_kpi_lake(
        follow_records(spark, stream_path), lake_path, job.run
    ).awaitTermination()
    return (
        read_kpi_lake(spark, lake_path)
        .groupBy(ingest_hour_start().alias("hour_start"))
        .agg(
            count_distinct("batch_start").alias("batches"),
            count("*").alias("lake_rows"),
            F.sum("count_status").alias("count_status"),
        )
    )


STREAM_RESTART_FROM_CHECKPOINT_SQL = f"""
SELECT date_trunc('hour', batch_start) AS hour_start, count(DISTINCT batch_start) AS batches,
       count(*) AS lake_rows, sum(count_status)::BIGINT AS count_status
FROM {duck.BATCH_ROWS} GROUP BY ALL
"""


def stream_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream into log fields, quarantining corrupt payloads."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "decode")
    stream_df = follow_records(spark, job.source)
    record_jobs.start_decoding(stream_df, job.output, job.run).awaitTermination()
    return record_jobs.read_decoded(spark, job.output)


STREAM_JSON_DECODE_SQL = f"""
SELECT seq_no, {duck.build_select_list(duck.JSON_FIELD)}, NULL::VARCHAR AS corrupt_payload
FROM {duck.JSON_OBJECTS}
UNION ALL BY NAME
SELECT seq_no, payload AS corrupt_payload FROM stream_records
ANTI JOIN {duck.JSON_OBJECTS} USING (seq_no)
"""


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream in hourly partitions and return the archived records."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "archive")
    stream_df = follow_records(spark, job.source)
    record_jobs.start_archive(stream_df, job.output, job.run).awaitTermination()
    return record_jobs.read_archive(spark, job.output)


STREAM_RAW_ARCHIVE_SQL = f"""
SELECT seq_no, partition_key, {duck.to_utc_timestamp("arrived_at")} AS arrived_at, payload,
       strftime({duck.to_utc_timestamp("arrived_at")},
                'ingest_year=%Y/ingest_month=%m/ingest_day=%d/ingest_hour=%H/') AS folder
FROM stream_records
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records resent by producer retries, keeping the first arrival."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "resends")
    stream_df = follow_records(spark, job.source)
    record_jobs.start_dropping_resends(
        stream_df, job.output, job.run
    ).awaitTermination()
    return record_jobs.read_first_arrivals(spark, job.output)


STREAM_DROP_RESENDS_SQL = f"""
SELECT seq_no, partition_key, {duck.to_utc_timestamp("arrived_at")} AS arrived_at, payload FROM stream_records
QUALIFY row_number() OVER (PARTITION BY partition_key, payload ORDER BY arrived_at, seq_no) = 1
"""


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per postal code in five-minute tumbling windows of arrival time."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "status-counts")
    stream_df = follow_records(spark, job.source)
    windows.start_status_counts(stream_df, job.output, job.run).awaitTermination()
    return windows.read_status_counts(spark, job.output)


STREAM_STATUS_COUNTS_SQL = f"""
SELECT {duck.time_bucket("arrived_at", 300)} AS window_start, postal_code, status, count(*) AS status_count
FROM {duck.NON_EMPTY_RECORDS} GROUP BY ALL
"""


def stream_running_operator_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's final running means across log and reading records."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "operator-kpis")
    stream_df = follow_records(spark, job.source)
    live_tables.start_operator_kpis(stream_df, job.output, job.run).awaitTermination()
    return live_tables.read_operator_kpis(spark, job.output)


STREAM_RUNNING_OPERATOR_KPIS_SQL = f"""
SELECT operator, count(signal) AS signal_count, count(metres) AS precision_count,
       avg(signal) AS avg_signal_strength, avg(metres) AS avg_gps_precision,
       max({duck.to_utc_timestamp("arrived_at")}) AS last_arrived_at
FROM (
    SELECT arrived_at, {duck.JSON_FIELD.format("operator")} AS operator,
           coalesce({_json_measure_sql("signal")}, {_json_measure_sql("signal_strength")}) AS signal,
           coalesce({_json_measure_sql("precission")}, {_json_measure_sql("gps_precision")}) AS metres
    FROM {duck.JSON_OBJECTS}
)
WHERE coalesce(signal, metres) IS NOT NULL GROUP BY operator
"""


def stream_to_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log and reading records into the lake and return the three dashboard KPI tables."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "kpis")
    stream_df = follow_records(spark, job.source)
    lake_path = files.join(job.folder, "lake")
    start_kpi_lake(
        stream_df, lake_path, job.run, (LOG_FIELD_MAPPING, READING_FIELD_MAPPING)
    ).awaitTermination()
    start_kpi_panels(
        spark, lake_path, job.output, replace(job.run, name="panels")
    ).awaitTermination()
    return read_kpi_panels(spark, job.output)


STREAM_TO_KPI_DASHBOARD_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT operator, postal_code,
           coalesce(status, {duck.JSON_FIELD.format("network_status")}) AS status,
           coalesce({_json_measure_sql("signal")}, {_json_measure_sql("signal_strength")}) AS dbm,
           coalesce({_json_measure_sql("precission")}, {_json_measure_sql("gps_precision")}) AS metres
    FROM {duck.NON_EMPTY_RECORDS}
)
SELECT 'signal' AS panel, operator, NULL::VARCHAR AS postal_code, NULL::VARCHAR AS status,
       count(dbm) AS record_count, avg(dbm) AS mean_value
FROM kept GROUP BY operator
UNION ALL
SELECT 'precision', operator, NULL, NULL, count(metres), avg(metres) FROM kept GROUP BY operator
UNION ALL
SELECT 'status', NULL, postal_code, status, count(*), NULL FROM kept GROUP BY postal_code, status
"""


def stream_readings_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream's readings into a catalog table, query it in SQL, and return its rows."""
    job = prepare_catch_up(spark, data_dir, _TABLE, "readings")
    with temporary_name(spark) as table:
        load_readings(spark, job.source, job.output, table, job.run)
        report_mean_signal(spark, table, files.join(job.folder, "mean-signal"))
        return write_and_reload(spark.table(table), files.join(job.folder, "rows"))


STREAM_READINGS_TO_CATALOG_SQL = rf"""
WITH fields AS MATERIALIZED (
    SELECT seq_no, {duck.to_utc_timestamp("arrived_at")} AS received_at, regexp_extract(
               {duck.JSON_FIELD.format("timestamp")},
               '^(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{{1,6}})?)'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$', ['clock', 'sign', 'hh', 'mm']
           ) AS stamp,
           {duck.JSON_FIELD.format("operator")} AS operator,
           {duck.JSON_FIELD.format("signal_strength")} AS dbm,
           {duck.JSON_FIELD.format("gps_precision")} AS metres,
           {duck.JSON_FIELD.format("network_status")} AS network_status,
           {duck.JSON_FIELD.format("postal_code")} AS postal_code
    FROM {duck.JSON_OBJECTS}
)
SELECT seq_no, try_cast(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
           60 * try_cast(stamp.sign || stamp.hh AS INT) + try_cast(stamp.sign || stamp.mm AS INT), 0
       )) AS measured_at, received_at, operator, {duck.parse_measure("dbm")} AS signal_strength,
       {duck.parse_measure("metres")} AS gps_precision, network_status, postal_code,
       year(received_at)::INT AS ingest_year, month(received_at)::INT AS ingest_month,
       day(received_at)::INT AS ingest_day, hour(received_at)::INT AS ingest_hour
FROM fields WHERE coalesce(dbm, metres, network_status) IS NOT NULL
"""
