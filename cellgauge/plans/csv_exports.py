"""Queries on ``csv_lines``, an archive of CSV exports with headers, stored one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.jobs.end_to_end import run_pipeline
from cellgauge.jobs.log_reports import profile_logs, report_kpis
from cellgauge.jobs.producer import add_partition_keys, publish_csv
from cellgauge.operators.records import with_parsed_record
from cellgauge.plans import duck
from cellgauge.schema import LOG_FIELDS
from cellgauge.sources import files
from cellgauge.sources.catalog import temporary_name
from cellgauge.sources.csv_logs import read_lines, read_logs
from cellgauge.sources.tables import read_table, table_path
from cellgauge.workspace import new_scratch_path

_SPLIT_LINES = """(
    SELECT file_id, line_id, line_text,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS written,
           list_transform(written, lambda field: CASE WHEN field LIKE '"%'
               THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               ELSE field END) AS texts
    FROM csv_lines
)"""
_RECORDS = f"""(
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS row_number FROM (
        SELECT *, first(texts) OVER file AS header FROM {_SPLIT_LINES}
        WINDOW file AS (PARTITION BY file_id ORDER BY line_id)
        QUALIFY row_number() OVER file > 1 AND trim(line_text, ' ') <> ''
    )
)"""
_AS_SENT = "texts[list_position(header, '{0}')]"
_AS_SCANNED = (
    f"CASE WHEN written[list_position(header, '{{0}}')] <> '' "
    f"THEN nullif({_AS_SENT}, 'empty_values') END"
)
_MEANS = f"""
    avg({duck.parse_measure("signal")}) AS avg_signal_strength,
    avg({duck.parse_measure("precission")}) AS avg_gps_precision
"""


def _csv_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "csv_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all files as string columns, converting the null marker to null."""
    return read_logs(spark, _csv_lines_path(data_dir)).drop("line_id")


CSV_SCAN_SQL = f"SELECT file_id, {duck.build_select_list(_AS_SCANNED)} FROM {_RECORDS}"


def log_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return each field's counts, cardinality and range."""
    return profile_logs(
        spark, _csv_lines_path(data_dir), new_scratch_path(spark, "log-profile")
    )["fields"]


LOG_PROFILE_REPORT_SQL = duck.text_profile(f"({CSV_SCAN_SQL})")


def log_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job and return the mean signal strength and GPS precision per operator."""
    return report_kpis(
        spark, _csv_lines_path(data_dir), new_scratch_path(spark, "log-kpis")
    )["operator_kpis"]


LOG_KPI_REPORT_SQL = f"""
SELECT operator, {_MEANS} FROM ({CSV_SCAN_SQL}) WHERE operator IS NOT NULL GROUP BY operator
"""


def csv_to_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and return the published records with their parsed fields."""
    stream_path = new_scratch_path(spark, "stream")
    publish_csv(spark, _csv_lines_path(data_dir), stream_path)
    records = read_table(
        spark, stream_path, "file_id bigint, partition_key string, payload string"
    )
    return with_parsed_record(records, LOG_FIELDS).select(
        "file_id", col("partition_key").alias("record_key"), "payload", "record.*"
    )


def record_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's partition key: ``activity``, or the row number if the file lacks it."""
    records = add_partition_keys(
        read_lines(spark, _csv_lines_path(data_dir)), "activity"
    )
    return records.select("file_id", "row_number", "partition_key")


RECORD_PARTITION_KEY_SQL = f"""
SELECT file_id, row_number,
       CASE WHEN 'activity' IN header THEN coalesce({_AS_SENT.format("activity")}, 'None')
            ELSE row_number::VARCHAR END AS partition_key
FROM {_RECORDS}
"""


def csv_to_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV to stream, lake and catalog, and return true KPIs per operator."""
    scratch_dir = new_scratch_path(spark, "flow")
    paths = {
        name: files.join(scratch_dir, name)
        for name in ("stream", "lake", "checkpoints", "result")
    }
    with temporary_name(spark) as table_name:
        return run_pipeline(spark, _csv_lines_path(data_dir), table=table_name, **paths)


CSV_TO_LAKE_END_TO_END_SQL = f"""
SELECT operator, {_MEANS}, count(status) AS count_status
FROM (SELECT {duck.build_select_list(_AS_SENT)} FROM {_RECORDS} WHERE list_max(texts[:len(header)]) <> '')
GROUP BY operator
"""
