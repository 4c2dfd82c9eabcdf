"""The main streaming job: aggregates JSON records into 100-second KPI batches in the hourly lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, json_object_keys
from pyspark.sql.streaming import StreamingQuery

from cellgauge.operators.batch_kpis import batch_totals, status_totals
from cellgauge.schema import BATCH_SECONDS, LOG_FIELD_MAPPING, RecordFieldMapping
from cellgauge.sources import files
from cellgauge.sources.kpi_lake import upsert_to_lake
from cellgauge.sources.tables import read_table
from cellgauge.streaming.runner import Run, append_batch, follow_records


def run_kpi_job(
    spark: SparkSession,
    job_name: str,
    stream_path: str,
    lake: str,
    checkpoint_dir: str,
    live: bool = False,
    files_per_batch: int | None = None,
    shapes: Sequence[RecordFieldMapping] = (LOG_FIELD_MAPPING,),
) -> StreamingQuery:
    """Start the job on a stream directory, or resume it from the checkpoint for ``job_name``."""
    records_df = follow_records(spark, stream_path, files_per_batch)
    return start_kpi_lake(records_df, lake, Run(job_name, checkpoint_dir, live), shapes)


def start_kpi_lake(
    records_df: DataFrame,
    lake: str,
    run: Run,
    shapes: Sequence[RecordFieldMapping] = (LOG_FIELD_MAPPING,),
) -> StreamingQuery:
    """Parse any record stream, drop empty records, and upsert each batch's KPIs into the lake.

    ``shapes`` lists field mappings in priority order; later ones are fallbacks for missing values.
    For unmapped fields, only the names are recorded, for :func:`read_field_names`.
    """

    def process_batch(totals_df: DataFrame, batch_name: str) -> None:
        field_names_df = totals_df.select(
            explode("field_names").alias("field_name")
        ).distinct()
        append_batch(field_names_df, _field_names_path(run), batch_name)
        upsert_to_lake(batch_totals(totals_df), lake, batch_name)

    with_field_names_df = records_df.withColumn(
        "field_names", json_object_keys("payload")
    )
    return run.for_each_batch(
        with_field_names_df,
        process_batch,
        lambda batch_df: status_totals(batch_df, shapes, per=["field_names"]),
        interval_seconds=BATCH_SECONDS,
    )


def read_field_names(spark: SparkSession, run: Run) -> DataFrame:
    """Read the discovered schema: each distinct ``field_name`` in the records the job retained."""
    return read_table(spark, _field_names_path(run), "field_name string").distinct()


def _field_names_path(run: Run) -> str:
    return files.join(run.folder, "fields")
