"""End-to-end pipeline: CSV logs to stream, hourly lake, catalog and operator KPIs."""

from pyspark.sql import DataFrame, SparkSession

from cellgauge.jobs.producer import publish_csv
from cellgauge.sources import files
from cellgauge.sources.catalog import register_lake, run_sql, quote_table_identifier
from cellgauge.sources.kpi_lake import LAKE_SCHEMA
from cellgauge.sources.tables import to_struct_type
from cellgauge.streaming.kpi_job import run_kpi_job

_WEIGHTED_KPIS_SQL = """
SELECT operator,
       try_divide(sum(signal_sum), sum(signal_count)) AS avg_signal_strength,
       try_divide(sum(precision_sum), sum(precision_count)) AS avg_gps_precision,
       sum(`count_status_#2`) AS count_status
FROM {table}
GROUP BY operator
"""


def run_pipeline(
    spark: SparkSession,
    csv_path: str,
    stream_path: str,
    lake: str,
    checkpoint_dir: str,
    table: str,
    result_path: str,
) -> DataFrame:
    """Publish CSV logs, consume the stream into the lake, then register and query the lake.

    Returns per-operator KPIs and writes them to ``result_path``. Means are weighted by record
    count, using the sums and counts stored alongside the lake's batch means. Every call republishes
    the logs, so an existing ``result_path`` raises ``FileExistsError`` before publishing.
    """
    if files.exists(spark, result_path):
        raise FileExistsError(f"{result_path} holds the result of an earlier run")
    publish_csv(spark, csv_path, stream_path)
    run_kpi_job(spark, table, stream_path, lake, checkpoint_dir).awaitTermination()
    register_lake(spark, table, lake, to_struct_type(LAKE_SCHEMA))
    return run_sql(
        spark,
        _WEIGHTED_KPIS_SQL.format(table=quote_table_identifier(table)),
        result_path,
    )
