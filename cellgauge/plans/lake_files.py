"""Queries on ``lake_objects``, an archive of a data lake bucket with one row per file."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cellgauge.jobs.dashboard import METRICS_SCHEMA, refresh_dashboard
from cellgauge.jobs.lake_maintenance import compact_lake
from cellgauge.schema import INGEST_COLUMNS, STORED_COLUMNS
from cellgauge.sources import files
from cellgauge.sources.bucket import (
    FolderBucket,
    LakeFileInventory,
    TableBucket,
    list_files,
    read_lake,
)
from cellgauge.sources.catalog import register_lake, temporary_name
from cellgauge.sources.hourly_lake import to_logical_names
from cellgauge.sources.tables import (
    create_empty_df,
    load_table,
    write_and_reload,
    table_path,
)
from cellgauge.workspace import new_scratch_path

_PREFIX = "processed-data/"
_DASHBOARD_HOUR = (
    f"{_PREFIX}ingest_year=2025/ingest_month=05/ingest_day=13/ingest_hour=12/"
)
_FIRST_CRAWL = datetime(2025, 5, 13, 12, tzinfo=UTC)
_KNOWN_COLUMNS = ("object_key", *INGEST_COLUMNS, *STORED_COLUMNS)


def _load_bucket(spark: SparkSession, data_dir: str) -> TableBucket:
    return TableBucket(load_table(spark, data_dir, "lake_objects"))


def lake_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's Parquet files with their directories and sizes."""
    return list_files(_load_bucket(spark, data_dir), _PREFIX)


LAKE_FILE_LISTING_SQL = """
SELECT object_key, regexp_replace(object_key, '[^/]*$', '') AS folder,
       octet_length(file_bytes) AS size_bytes
FROM lake_objects WHERE object_key LIKE 'processed-data/%.parquet'
"""


def lake_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable lake files into one DataFrame, decoding them directly from the archive."""
    return read_lake(_load_bucket(spark, data_dir), _PREFIX).select(*_KNOWN_COLUMNS)


def parquet_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the bucket to a directory and read its valid files with Spark's native reader."""
    bucket_dir = new_scratch_path(spark, "bucket")
    _load_bucket(spark, data_dir).restore(bucket_dir)
    return read_lake(FolderBucket(spark, bucket_dir)).select(*_KNOWN_COLUMNS)


def lake_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreadable lake files with their sizes and the reason each is skipped."""
    return LakeFileInventory(_load_bucket(spark, data_dir), _PREFIX).unreadable


def lake_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's columns and types, with the files and time range each covers."""
    return LakeFileInventory(_load_bucket(spark, data_dir), _PREFIX).column_report()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for the 2025-05-13 12:00 partition, charting signal by operator."""
    lake_path = table_path(data_dir, "lake_objects")
    output_path = new_scratch_path(spark, "dashboard")
    dashboard = refresh_dashboard(
        spark, lake_path, _DASHBOARD_HOUR, "operator", "avg_signal_#0", output_path
    )
    return dashboard.figures() if dashboard else create_empty_df(spark, METRICS_SCHEMA)


def lake_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each hourly partition and return its before/after file counts and output totals."""
    lake_path = table_path(data_dir, "lake_objects")
    target_path = new_scratch_path(spark, "compacted")
    compaction = compact_lake(spark, lake_path, _PREFIX, target_path)
    hourly_counts_df = (
        to_logical_names(compaction.rows)
        .groupBy(*INGEST_COLUMNS)
        .agg(
            coalesce(F.sum("count_status"), lit(0)).alias("count_status"),
            count("min_signal").alias("min_signal_values"),
        )
    )
    return compaction.hours.join(hourly_counts_df, list(INGEST_COLUMNS))


def lake_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake as of 2025-05-13 12:00 UTC, refresh it, and return counts per hour."""
    objects_df = load_table(spark, data_dir, "lake_objects")
    scratch_dir = new_scratch_path(spark, "crawl")
    bucket_dir = files.join(scratch_dir, "bucket")
    is_before_first_crawl = col("modified_at") < lit(_FIRST_CRAWL)
    with temporary_name(spark) as table_name:
        for crawl_filter in (is_before_first_crawl, ~is_before_first_crawl):
            TableBucket(objects_df.filter(crawl_filter)).restore(bucket_dir)
            register_lake(spark, table_name, files.join(bucket_dir, _PREFIX))
        hourly_counts_df = (
            to_logical_names(spark.table(table_name))
            .groupBy(*INGEST_COLUMNS)
            .agg(
                count("*").alias("lake_rows"),
                count("avg_signal").alias("signal_values"),
                count("avg_precission").alias("precission_values"),
                count("min_signal").alias("min_signal_values"),
            )
        )
        return write_and_reload(hourly_counts_df, files.join(scratch_dir, "hours"))
