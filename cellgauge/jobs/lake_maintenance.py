"""Lake maintenance jobs: compaction, replay deduplication, backfills and daily rollups.

Each job writes to a new location or overwrites whole partitions, so reruns never duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    when,
    xxhash64,
)

from cellgauge.functions.time import padded_ingest_partition_columns
from cellgauge.operators.batch_kpis import batch_totals, status_totals
from cellgauge.operators.joins import LookupTable
from cellgauge.operators.lake_health import daily_history, find_duplicate_files
from cellgauge.operators.sketches import daily_area_sketches
from cellgauge.schema import (
    INGEST_COLUMNS,
    INGEST_DAY,
    LOG_FIELD_MAPPING,
    RecordFieldMapping,
)
from cellgauge.sources import files
from cellgauge.sources.bucket import (
    LakeFileInventory,
    get_partition_root,
    folder_from_key,
    ingest_columns_from_key,
    open_bucket,
)
from cellgauge.sources.hourly_lake import (
    read_hourly_partitions,
    to_stored_names,
    write_hourly_partitions,
)
from cellgauge.sources.kpi_lake import totals_to_lake_rows
from cellgauge.sources.tables import read_table, write_partitions, write_table
from cellgauge.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_BACKFILL = "backfill"


@dataclass(frozen=True)
class CompactionResult:
    """Compaction output: hourly file and row counts, compacted rows and unreadable files."""

    hours: DataFrame
    rows: DataFrame
    unreadable: DataFrame


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    prefix: str,
    target_path: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Compact the hourly partitions under a prefix into one file per ``file_bytes`` of input.

    The source is not modified, and unreadable files are listed in ``<target_path>-unreadable``.
    Output row counts are validated against the source Parquet footers, so readers can safely switch
    to ``target_path`` afterwards.
    """
    source_path = files.join(lake_path, get_partition_root(prefix))
    if files.qualified(spark, target_path) == files.qualified(spark, source_path):
        raise ValueError(
            "compact into another folder, so that the source survives a failure"
        )
    inventory = LakeFileInventory(
        open_bucket(spark, lake_path), prefix, hours_only=True
    )
    inventory.report(f"{target_path.rstrip('/')}-unreadable")
    partition_stats_df = _summarize_hourly_partitions(inventory.readable)
    target_file_count = ceil(col("bytes") / file_bytes)
    file_counts_df = partition_stats_df.select(
        "_folder", *INGEST_COLUMNS, target_file_count.alias("_parts")
    )
    source_df = LookupTable(file_counts_df, ["_folder"]).attach(
        inventory.rows().withColumn("_folder", folder_from_key())
    )
    # Hash whole source files into buckets so an hourly partition's file count never increases.
    bucket_id = pmod(xxhash64("object_key"), col("_parts"))
    repartitioned_df = source_df.repartition(*INGEST_COLUMNS, bucket_id).drop(
        "object_key", "_folder", "_parts"
    )
    if len(repartitioned_df.columns) > len(INGEST_COLUMNS):
        write_table(
            repartitioned_df.withColumns(padded_ingest_partition_columns()),
            target_path,
            INGEST_COLUMNS,
            "replace",
        )
    compacted_df = read_hourly_partitions(spark, target_path, repartitioned_df.schema)
    return CompactionResult(
        _validate_hourly_row_counts(partition_stats_df, compacted_df),
        compacted_df,
        inventory.unreadable,
    )


def drop_replayed_files(lake_df: DataFrame, target_path: str) -> DataFrame:
    """Write the lake to a new ``target_path``, excluding rows from replayed files.

    Returns the per-file report from :func:`find_duplicate_files`.
    """
    duplicate_report_df = find_duplicate_files(lake_df)
    replay_lookup = LookupTable(
        duplicate_report_df.filter("is_replay").select("file_id"), ["file_id"]
    )
    write_hourly_partitions(
        to_stored_names(replay_lookup.attach(lake_df, "left_anti")),
        target_path,
        "errorifexists",
    )
    return duplicate_report_df


def backfill(
    records_df: DataFrame,
    lake_path: str,
    field_mappings: Sequence[RecordFieldMapping] = (LOG_FIELD_MAPPING,),
) -> None:
    """Recompute lake rows from retained or archived records and overwrite the affected partitions.

    The records must cover each hour in full, because that partition's existing rows are dropped.
    """
    totals_df = batch_totals(status_totals(records_df, field_mappings)).withColumn(
        "written_by", lit(_BACKFILL)
    )
    write_hourly_partitions(totals_to_lake_rows(totals_df), lake_path, "replace")


def summarize_backfill(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each hour's backfill outcome (``kept``, ``replaced`` or ``added``) and current counts."""
    existing_hours_df = before_df.select(
        *INGEST_COLUMNS, lit(True).alias("existed")
    ).distinct()
    hourly_stats_df = after_df.groupBy(*INGEST_COLUMNS).agg(
        bool_or(col("written_by").eqNullSafe(_BACKFILL)).alias("backfilled"),
        count("*").alias("lake_rows"),
        F.sum("count_status").alias("count_status"),
    )
    outcome = (
        when(~col("backfilled"), "kept")
        .when(col("existed"), "replaced")
        .otherwise("added")
    )
    return hourly_stats_df.join(existing_hours_df, list(INGEST_COLUMNS), "left").select(
        *INGEST_COLUMNS, outcome.alias("outcome"), "lake_rows", "count_status"
    )


def update_daily_rollups(lake_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the daily history partitions covered by ``lake_df`` and return the full table."""
    return _overwrite_daily_partitions(daily_history(lake_df), table_path)


def update_daily_sketches(lake_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the daily area sketches covered by ``lake_df`` and return the full table."""
    return _overwrite_daily_partitions(daily_area_sketches(lake_df), table_path)


def _overwrite_daily_partitions(df: DataFrame, table_path: str) -> DataFrame:
    write_partitions(df, table_path, INGEST_DAY)
    return read_table(df.sparkSession, table_path, df.schema)


def _summarize_hourly_partitions(readable_files_df: DataFrame) -> DataFrame:
    """Return the partition values and the file, row and byte counts of each hourly directory."""
    return (
        readable_files_df.withColumns(
            {"_folder": folder_from_key(), **ingest_columns_from_key()}
        )
        .groupBy("_folder", *INGEST_COLUMNS)
        .agg(
            count("*").alias("files"),
            F.sum("row_count").alias("rows"),
            F.sum("size_bytes").alias("bytes"),
        )
    )


def _validate_hourly_row_counts(
    partition_stats_df: DataFrame, compacted_df: DataFrame
) -> DataFrame:
    """Return hourly row counts and before/after file counts. Raise if any row count changed."""
    before_df = partition_stats_df.groupBy(*INGEST_COLUMNS).agg(
        F.sum("files").alias("files_before"), F.sum("rows").alias("rows_before")
    )
    after_df = (
        compacted_df.withColumn("file", input_file_name())
        .groupBy(*INGEST_COLUMNS)
        .agg(count_distinct("file").alias("files_after"), count("*").alias("lake_rows"))
    )
    hourly_counts_df = materialize(
        before_df.filter("rows_before > 0").join(after_df, list(INGEST_COLUMNS), "left")
    )
    if mismatch := hourly_counts_df.filter(
        ~col("rows_before").eqNullSafe(col("lake_rows"))
    ).first():
        raise RuntimeError(f"compaction changed an hour's number of rows: {mismatch}")
    return hourly_counts_df.drop("rows_before")
