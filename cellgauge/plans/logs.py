"""Queries on ``mobile_logs``: raw log rows parsed into string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.functions.json import encode_fields
from cellgauge.jobs.log_reports import validate_logs
from cellgauge.jobs.producer import publish_rows
from cellgauge.operators import areas, cleaning, kpis, profile, sketches
from cellgauge.operators.aggregate import aggregate
from cellgauge.plans import duck
from cellgauge.schema import LOG_CATEGORICAL_FIELDS, LOG_FIELDS, RECORD_SCHEMA
from cellgauge.sources import files
from cellgauge.sources.record_stream import with_key_position
from cellgauge.sources.tables import load_table, read_table
from cellgauge.workspace import materialize, new_scratch_path

_SIGNAL = duck.parse_measure("signal")
_PRECISION = duck.parse_measure("precission")


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "mobile_logs")


def _load_null_normalized_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_marker_with_null(_load_logs(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, ordered by ``log_id`` for a deterministic result."""
    return profile.preview(_load_logs(spark, data_dir), ["log_id"])


PREVIEW_ROWS_SQL = "SELECT * FROM mobile_logs ORDER BY log_id LIMIT 5"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows in which every log field is null or empty."""
    return cleaning.drop_null_rows(_load_logs(spark, data_dir), LOG_FIELDS)


DROP_NULL_ROWS_SQL = (
    f"SELECT * FROM mobile_logs WHERE concat({duck.LOG_FIELDS_SQL}) <> ''"
)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the KPI columns and cast measures to numbers; unparseable values become null."""
    columns = ["log_id", "operator", "postal_code", "status", "signal", "precission"]
    return cleaning.cast_measures(_load_logs(spark, data_dir).select(columns))


CAST_MEASURES_SQL = f"""
SELECT log_id, operator, postal_code, status, {_SIGNAL} AS signal, {_PRECISION} AS precission
FROM mobile_logs
"""


def union_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union logs and typed readings, using the log schema's column names."""
    readings_df = load_table(spark, data_dir, "network_metrics").withColumnsRenamed(
        {
            "signal_strength": "signal",
            "gps_precision": "precission",
            "network_status": "status",
        }
    )
    combined_df = cleaning.union_by_name(
        [cleaning.cast_measures(_load_logs(spark, data_dir)), readings_df]
    )
    return combined_df.select("log_id", "reading_id", "measured_at", *LOG_FIELDS)


UNION_RECORD_SHAPES_SQL = f"""
SELECT log_id, reading_id, measured_at, {duck.LOG_FIELDS_SQL} FROM (
    SELECT * REPLACE ({_SIGNAL} AS signal, {_PRECISION} AS precission) FROM mobile_logs
    UNION ALL BY NAME
    SELECT reading_id, {duck.to_utc_timestamp("measured_at")} AS measured_at, operator, postal_code,
           signal_strength AS signal, gps_precision AS precission, network_status AS status
    FROM network_metrics
)
"""


def log_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logs, quarantine invalid rows and return their failure reasons."""
    scratch_dir = new_scratch_path(spark, "validation")
    accepted_path = files.join(scratch_dir, "accepted")
    quarantine_path = files.join(scratch_dir, "quarantine")
    return validate_logs(
        _load_logs(spark, data_dir), accepted_path, quarantine_path
    ).select("log_id", "reasons")


LOG_VALIDATE_QUARANTINE_SQL = f"""
SELECT log_id, concat_ws(',',
    CASE WHEN coalesce(trim(operator, ' '), '') = '' THEN 'operator' END,
    CASE WHEN regexp_full_match(postal_code, '[0-9]{{5}}') IS NOT TRUE THEN 'postal_code' END,
    CASE WHEN ({_SIGNAL} BETWEEN -140 AND -30) IS NOT TRUE THEN 'signal' END,
    CASE WHEN ({_PRECISION} >= 0) IS NOT TRUE THEN 'precission' END,
    CASE WHEN coalesce(trim(status, ' '), '') = '' THEN 'status' END
) AS reasons
FROM {duck.NULL_NORMALIZED_LOGS} WHERE reasons <> ''
"""


def kpi_avg_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signal strength per operator."""
    return kpis.avg_signal(_load_null_normalized_logs(spark, data_dir))


KPI_AVG_SIGNAL_SQL = f"""
SELECT operator, avg({_SIGNAL}) AS avg_signal_strength FROM {duck.NULL_NORMALIZED_LOGS} GROUP BY operator
"""


def kpi_operator_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signal strength and GPS precision per non-null operator."""
    return kpis.operator_kpis(_load_null_normalized_logs(spark, data_dir))


KPI_OPERATOR_JOIN_SQL = f"""
SELECT * FROM ({KPI_AVG_SIGNAL_SQL}) JOIN (
    SELECT operator, avg({_PRECISION}) AS avg_gps_precision FROM {duck.NULL_NORMALIZED_LOGS} GROUP BY ALL
) USING (operator)
"""


def kpi_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per postal code and network status."""
    return kpis.status_counts(_load_null_normalized_logs(spark, data_dir))


KPI_STATUS_COUNTS_SQL = f"""
SELECT postal_code, status, count(*) AS status_count FROM {duck.NULL_NORMALIZED_LOGS} GROUP BY ALL
"""


def kpi_operator_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal, GPS precision and status count by operator and postal code in one batch."""
    return kpis.area_kpis(drop_null_rows(spark, data_dir))


KPI_OPERATOR_POSTAL_SQL = f"""
SELECT operator, postal_code, avg({_SIGNAL}) AS avg_signal, avg({_PRECISION}) AS avg_precission,
       count(status) AS count_status
FROM ({DROP_NULL_ROWS_SQL}) GROUP BY ALL
"""


def name_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per operator and postal code, using the lake's stored column names."""
    return kpis.area_kpis(drop_null_rows(spark, data_dir), naming="indexed")


NAME_AGGREGATES_SQL = f"""
SELECT operator, postal_code, avg_signal AS "avg_signal_#0",
       avg_precission AS "avg_precission_#1", count_status AS "count_status_#2"
FROM ({KPI_OPERATOR_POSTAL_SQL})
"""


def aggregate_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a configured list of aggregates per network generation and activity."""
    agg_specs = [
        ("signal", "avg"),
        ("signal", "min"),
        ("signal", "stddev"),
        ("precission", "max"),
        ("precission", "sum"),
        ("status", "count"),
        ("postal_code", "count_distinct"),
    ]
    logs_df = cleaning.cast_measures(_load_null_normalized_logs(spark, data_dir))
    return aggregate(logs_df, ["network", "activity"], agg_specs)


AGGREGATE_GROUPED_SQL = f"""
SELECT network, activity, avg({_SIGNAL}) AS avg_signal, min({_SIGNAL}) AS min_signal,
       stddev_samp({_SIGNAL}) AS stddev_signal, max({_PRECISION}) AS max_precission,
       sum({_PRECISION}) AS sum_precission, count(status) AS count_status,
       count(DISTINCT postal_code) AS count_distinct_postal_code
FROM {duck.NULL_NORMALIZED_LOGS} GROUP BY ALL
"""


def aggregate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and network-wide KPIs as a single row."""
    agg_specs = [
        ("*", "count"),
        ("signal", "avg"),
        ("precission", "avg"),
        ("status", "count"),
    ]
    logs_df = cleaning.cast_measures(_load_null_normalized_logs(spark, data_dir))
    return aggregate(logs_df, [], agg_specs).withColumnRenamed("count_*", "row_count")


AGGREGATE_GLOBAL_SQL = f"""
SELECT count(*) AS row_count, avg({_SIGNAL}) AS avg_signal, avg({_PRECISION}) AS avg_precission,
       count(status) AS count_status
FROM {duck.NULL_NORMALIZED_LOGS}
"""


def kpi_breakdown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over operator, network and activity for drill-down."""
    return kpis.kpi_breakdown(
        _load_null_normalized_logs(spark, data_dir), ["operator", "network", "activity"]
    )


KPI_BREAKDOWN_TOTALS_SQL = f"""
SELECT grouping(operator, network, activity)::INT AS totalled, operator, network, activity,
       count(*) AS row_count, avg({_SIGNAL}) AS avg_signal, avg({_PRECISION}) AS avg_precission,
       count(status) AS count_status
FROM {duck.NULL_NORMALIZED_LOGS} GROUP BY CUBE (operator, network, activity) HAVING count(*) > 0
"""


def operator_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signal per normalized operator name, merging spelling variants."""
    return kpis.merge_operator_spellings(_load_logs(spark, data_dir))


OPERATOR_SPELLING_MERGE_SQL = f"""
SELECT nfc_normalize(lower(trim(operator, ' '))) AS operator_key,
       first(operator ORDER BY uses DESC, operator) AS display_name,
       count(DISTINCT operator) AS spellings, count(*) AS row_count,
       avg({_SIGNAL}) AS avg_signal_strength
FROM (SELECT *, count(*) OVER (PARTITION BY operator) AS uses FROM mobile_logs)
WHERE operator_key NOT IN ('', 'empty_values') GROUP BY operator_key
"""


def operator_rank_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by mean signal within each postal code."""
    return areas.rank_operators(_load_logs(spark, data_dir))


OPERATOR_RANK_BY_AREA_SQL = f"""
SELECT postal_code, operator, count(*) AS row_count, avg(level) AS avg_signal,
       sum(sum(level)) OVER area / sum(count(*)) OVER area AS area_avg_signal,
       rank() OVER (area ORDER BY round(avg(level), 6) DESC) AS signal_rank
FROM (SELECT *, {_SIGNAL} AS level FROM {duck.NULL_NORMALIZED_LOGS})
WHERE level IS NOT NULL AND operator <> '' AND postal_code <> ''
GROUP BY postal_code, operator WINDOW area AS (PARTITION BY postal_code)
"""


def worst_outage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten postal codes with the highest disconnection rate for each operator."""
    return areas.find_worst_areas(_load_logs(spark, data_dir))


WORST_OUTAGE_AREAS_SQL = f"""
SELECT operator, postal_code,
       (row_number() OVER (
           PARTITION BY operator ORDER BY down / reports DESC, reports DESC, postal_code
       ))::INT AS area_rank,
       reports AS row_count, down AS disconnected_count, down / reports AS disconnected_share
FROM (
    SELECT operator, postal_code, count(*) AS reports,
           count(*) FILTER ({duck.is_disconnected("status")}) AS down
    FROM {duck.NULL_NORMALIZED_LOGS} WHERE operator <> '' AND postal_code <> '' AND status <> ''
    GROUP BY ALL
)
WHERE reports >= 10 AND down > 0 QUALIFY area_rank <= 10
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct networks, operators and activities."""
    return profile.distinct_values(
        _load_null_normalized_logs(spark, data_dir), LOG_CATEGORICAL_FIELDS
    )


DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT * FROM {duck.cells(duck.NULL_NORMALIZED_LOGS, "network, operator, activity")}
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct networks, operators, activities and descriptions."""
    return profile.distinct_counts(
        _load_null_normalized_logs(spark, data_dir),
        [*LOG_CATEGORICAL_FIELDS, "description"],
    )


DISTINCT_COUNTS_SQL = f"""
SELECT column_name, count(DISTINCT [column_value]) AS distinct_count
FROM {duck.cells(duck.NULL_NORMALIZED_LOGS, "network, operator, activity, description")} GROUP BY ALL
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in a single pass without shuffling raw values."""
    return sketches.approx_distinct_counts(
        _load_null_normalized_logs(spark, data_dir), LOG_FIELDS
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, string min and max, and mean and stddev of numeric values."""
    value_counts_df = materialize(
        profile.value_counts(_load_null_normalized_logs(spark, data_dir), LOG_FIELDS)
    )
    return profile.describe_text(value_counts_df, LOG_FIELDS)


DESCRIBE_COLUMNS_SQL = duck.text_profile(duck.NULL_NORMALIZED_LOGS)


def text_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, cardinality and most frequent value."""
    return profile.column_statistics(
        _load_null_normalized_logs(spark, data_dir).select(*LOG_FIELDS)
    )


TEXT_COLUMN_STATISTICS_SQL = f"""
SELECT column_name, sum(uses)::BIGINT AS value_count, count(column_value) AS unique_count,
       first(column_value ORDER BY uses DESC, column_value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(column_value) AS uses FROM {duck.cells(duck.NULL_NORMALIZED_LOGS)} GROUP BY ALL)
GROUP BY column_name
"""


def json_encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row to the JSON payload that the producer sends."""
    return _load_logs(spark, data_dir).select(
        "log_id", encode_fields(LOG_FIELDS).alias("payload")
    )


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows to eight shards, keyed by postal code, and return the published records."""
    stream_path = new_scratch_path(spark, "stream")
    publish_rows(_load_logs(spark, data_dir), stream_path, "postal_code", shards=8)
    records_df = read_table(
        spark, stream_path, f"{RECORD_SCHEMA}, log_id bigint, shard int"
    )
    return with_key_position(records_df).select(
        "log_id",
        col("partition_key").alias("record_key"),
        "shard",
        "key_position",
        "payload",
    )
