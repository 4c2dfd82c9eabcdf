"""The KPI lake's schema, reader and exactly-once upserts of batch totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from cellgauge.functions.time import ingest_partition_columns, ingest_folder
from cellgauge.operators.batch_kpis import BATCH_KEYS
from cellgauge.operators.totals import (
    merge_totals_exprs,
    mean_precision_expr,
    mean_signal_expr,
)
from cellgauge.schema import AREA_KEYS, INGEST_COLUMNS
from cellgauge.sources import files
from cellgauge.sources.hourly_lake import (
    batch_file_name,
    publish_files,
    to_logical_names,
    to_stored_names,
)
from cellgauge.sources.tables import read_partitions, to_struct_type

LAKE_SCHEMA = (
    "operator string, postal_code string, `avg_signal_#0` double, `avg_precission_#1` double, "
    "`count_status_#2` bigint, batch_start timestamp, row_count bigint, signal_sum double, "
    "signal_count bigint, precision_sum double, precision_count bigint, "
    "statuses array<struct<status: string, records: bigint>>, written_by string, "
    "ingest_year int, ingest_month int, ingest_day int, ingest_hour int"
)


def select_lake_schema(column_names: Sequence[str]) -> StructType:
    """Return the subset of ``LAKE_SCHEMA`` with the given columns."""
    schema = to_struct_type(LAKE_SCHEMA)
    return StructType([schema[name] for name in column_names])


def totals_to_lake_rows(totals_df: DataFrame) -> DataFrame:
    """Convert batch totals to lake rows: the three KPIs plus the totals for weighted means."""
    return to_stored_names(
        totals_df.select(
            *AREA_KEYS,
            mean_signal_expr().alias("avg_signal"),
            mean_precision_expr().alias("avg_precission"),
            "count_status",
            *(
                name
                for name in totals_df.columns
                if name not in (*AREA_KEYS, "count_status")
            ),
        ).withColumns(ingest_partition_columns(col("batch_start")))
    )


def read_kpi_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the KPI lake with logical column names."""
    return to_logical_names(
        read_partitions(spark, lake_path, [""], LAKE_SCHEMA, pathGlobFilter="*.parquet")
    )


def upsert_to_lake(totals_df: DataFrame, lake_path: str, batch_name: str) -> None:
    """Upsert the micro-batch ``<job>-<number>``, keeping one row per KPI batch, operator and area.

    New KPI batches are appended as one file per hour. The latest gets its own file, because the
    next micro-batch usually contains more of its records. Updates are merged into the file that
    holds their KPI batch, and no other file is rewritten. Each file is replaced atomically and
    records the micro-batch in ``written_by``, so a retry applies only the missing updates.
    """
    spark = totals_df.sparkSession
    partition_dir = ingest_folder(col("batch_start"))
    start_seconds = unix_seconds("batch_start")
    # Safe to collect: one directory name per hour that the micro-batch spans.
    partition_dirs, latest_start = totals_df.agg(
        collect_set(partition_dir), F.max(start_seconds)
    ).first()
    existing_df = _read_job_rows(
        spark, lake_path, partition_dirs, batch_name.rpartition("-")[0]
    )
    batch_files_df = existing_df.select("batch_start", "file", "written_by").distinct()

    first_start = F.min(start_seconds).over(
        Window.partitionBy(partition_dir, "file", start_seconds == latest_start)
    )
    with_file_df = totals_df.join(batch_files_df, "batch_start", "left")
    pending_df = with_file_df.withColumn(
        "file", coalesce("file", batch_file_name(first_start, batch_name))
    )
    pending_df = pending_df.filter(~col("written_by").eqNullSafe(batch_name))
    affected_df = existing_df.join(
        with_file_df.select("file"), "file", "left_semi"
    ).select(pending_df.columns)
    merged_df = (
        pending_df.union(affected_df)
        .withColumn("file", concat(partition_dir, "file"))
        .groupBy("file", *BATCH_KEYS)
        .agg(*merge_totals_exprs(), flatten(collect_list("statuses")).alias("statuses"))
        .withColumn("written_by", lit(batch_name))
    )
    publish_files(
        totals_to_lake_rows(merged_df).drop(*INGEST_COLUMNS), lake_path, batch_name
    )


def _read_job_rows(
    spark: SparkSession, lake_path: str, partition_dirs: Sequence[str], job_name: str
) -> DataFrame:
    """Read a job's rows from the given hourly partitions, adding the source file name as ``file``."""
    partition_dirs = partition_dirs if files.exists(spark, lake_path) else []
    df = read_partitions(
        spark,
        lake_path,
        partition_dirs,
        LAKE_SCHEMA,
        pathGlobFilter=f"*-{job_name}-*.parquet",
    )
    file_name = (
        col("_metadata.file_name") if df.inputFiles() else lit(None).cast("string")
    )
    return to_logical_names(df.withColumn("file", file_name))
