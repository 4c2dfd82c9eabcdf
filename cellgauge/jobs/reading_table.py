"""Expose the stream's typed, unaggregated readings as a SQL table."""

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators.records import TYPED_READING_SCHEMA
from cellgauge.schema import BATCH_SECONDS
from cellgauge.sources.catalog import register_lake, run_sql, quote_table_identifier
from cellgauge.sources.tables import to_struct_type
from cellgauge.streaming.records import start_reading_archive
from cellgauge.streaming.runner import Run, follow_records

_MEAN_SIGNAL_SQL = (
    "SELECT operator, avg(signal_strength) AS avg_signal FROM {table} GROUP BY operator"
)


def load_readings(
    spark: SparkSession, stream_path: str, output_path: str, table: str, runner: Run
) -> None:
    """Append the stream's readings to hourly partitions and register them as ``table``.

    In live mode, the catalog entry is refreshed after every batch interval until the query stops.
    """
    query = start_reading_archive(
        follow_records(spark, stream_path), output_path, runner
    )
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(runner.interval_seconds or BATCH_SECONDS)
        register_lake(spark, table, output_path, to_struct_type(TYPED_READING_SCHEMA))


def report_mean_signal(spark: SparkSession, table: str, result_path: str) -> DataFrame:
    """Query the mean signal per operator and write the result to ``result_path``."""
    return run_sql(
        spark, _MEAN_SIGNAL_SQL.format(table=quote_table_identifier(table)), result_path
    )
