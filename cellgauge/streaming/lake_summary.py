"""The dashboard's live tables, refreshed incrementally so that each lake file is read only once.

Totals are stored per file and per day rather than in Spark's state store. A refresh reads the new
files, checks only their directories for replaced files, and re-aggregates only the affected days.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    regexp_replace,
    substring_index,
    try_divide,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.measures import to_finite_double
from cellgauge.operators.batch_kpis import (
    PANEL_INPUTS,
    PANEL_KEYS,
    kpi_panels,
    panel_contributions,
)
from cellgauge.schema import AREA_KEYS, INGEST_COLUMNS, LAKE_MEASURES
from cellgauge.sources import files
from cellgauge.sources.hourly_lake import stored_schema, to_logical_names
from cellgauge.sources.kpi_lake import select_lake_schema
from cellgauge.sources.merge_table import MergeTable
from cellgauge.sources.tables import read_table, write_partitions, write_snapshot
from cellgauge.streaming.runner import Run, Transform, read_parquet_stream

REFRESH_SECONDS = 300

_TOLERANT_READ_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
}
_LOGICAL_SCHEMA = (
    "operator string, avg_signal double, avg_precission double, count_status bigint"
)
_SUMMARY_SCHEMA = (
    "operator string, lake_rows bigint, avg_signal double, avg_precission double, "
    "min_signal double, max_signal double, count_status bigint"
)
_PANEL_SCHEMA = (
    "panel string, operator string, postal_code string, status string, record_count bigint, "
    "mean_value double"
)


def start_lake_summary(
    spark: SparkSession, lake: str, summary: str, run: Run, stored_names: bool = True
) -> StreamingQuery:
    """Stream the lake's files and publish the full operator summary at each refresh.

    Set ``stored_names=False`` if the files use logical column names, such as ``avg_signal``.
    """
    schema = (
        stored_schema(["operator", *LAKE_MEASURES]) if stored_names else _LOGICAL_SCHEMA
    )
    lake_df = read_parquet_stream(spark, lake, schema, **_TOLERANT_READ_OPTIONS).select(
        "*", "_metadata.file_path"
    )
    signal = to_finite_double(col("avg_signal"))
    precision = to_finite_double(col("avg_precission"))
    measure_exprs = {
        "lake_rows": lit(1),
        "signal_sum": signal,
        "signal_count": signal.isNotNull().cast("int"),
        "precision_sum": precision,
        "precision_count": precision.isNotNull().cast("int"),
        "count_status": col("count_status"),
        "min_signal": signal,
        "max_signal": signal,
    }
    measures_df = (to_logical_names(lake_df) if stored_names else lake_df).withColumns(
        measure_exprs
    )
    agg_functions = dict.fromkeys(measure_exprs, "sum") | {
        "min_signal": "min",
        "max_signal": "max",
    }
    return _publish_totals(
        measures_df, ["operator"], agg_functions, _summarize, summary, run
    )


def read_lake_summary(spark: SparkSession, summary: str) -> DataFrame:
    """Read the latest summary published by :func:`start_lake_summary`."""
    return read_table(spark, summary, _SUMMARY_SCHEMA)


def start_kpi_panels(
    spark: SparkSession, location: str, panels: str, run: Run
) -> StreamingQuery:
    """Stream a lake, subdirectory or single file, and publish the three KPI tables at each refresh.

    Means are record-weighted, computed from the sums and counts that the streaming job stores.
    """
    lake_df = read_parquet_stream(
        spark,
        location,
        select_lake_schema([*AREA_KEYS, *PANEL_INPUTS]),
        **_TOLERANT_READ_OPTIONS,
    )
    measures_df = panel_contributions(lake_df, keep=["_metadata.file_path"])
    agg_functions = {"record_count": "sum", "total": "sum"}
    return _publish_totals(
        measures_df, PANEL_KEYS, agg_functions, kpi_panels, panels, run
    )


def read_kpi_panels(spark: SparkSession, panels: str) -> DataFrame:
    """Read the latest tables published by :func:`start_kpi_panels`, identified by ``panel``."""
    return read_table(spark, panels, _PANEL_SCHEMA)


def _publish_totals(
    measures_df: DataFrame,
    keys: Sequence[str],
    agg_functions: Mapping[str, str],
    finalize: Transform,
    output_path: str,
    run: Run,
) -> StreamingQuery:
    """Aggregate a file stream with ``agg_functions``, apply ``finalize`` and publish a snapshot."""
    agg_exprs = [
        call_function(function, name).alias(name)
        for name, function in agg_functions.items()
    ]
    day_hash = xxhash64(substring_index("folder", f"/{INGEST_COLUMNS[-1]}=", 1))
    daily_totals_path = files.join(run.folder, "day-totals")

    def aggregate_by_file(batch_df: DataFrame) -> DataFrame:
        file_totals_df = batch_df.groupBy("file_path", *keys).agg(*agg_exprs)
        parent_dir = regexp_replace("file_path", "/[^/]*$", "")
        return file_totals_df.withColumn("folder", parent_dir).withColumn(
            "day", day_hash
        )

    def refresh_snapshot(new: DataFrame, batch_name: str) -> None:
        spark = new.sparkSession
        table = MergeTable(
            spark,
            files.join(run.folder, "file-totals"),
            new.schema.toNullable().toDDL(),
            "day",
        )
        table.merge(batch_name, new, _merge_file_totals)
        daily_totals_df = table.partitions_of(new).groupBy("day", *keys).agg(*agg_exprs)
        write_partitions(daily_totals_df, daily_totals_path, ["day"])
        write_snapshot(
            finalize(read_table(spark, daily_totals_path, daily_totals_df.schema)),
            output_path,
        )

    return run.for_each_batch(
        measures_df,
        refresh_snapshot,
        aggregate_by_file,
        interval_seconds=REFRESH_SECONDS,
    )


def _merge_file_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add the totals of new files, and drop those of files removed from the same directories."""
    # Safe to collect: one directory name per hour that receives more files in this micro-batch.
    updated_dirs = [
        row.folder
        for row in new.select("folder").intersect(stored[["folder"]]).collect()
    ]
    if updated_dirs:
        reader = new.sparkSession.read.format("binaryFile")
        reader = reader.options(recursiveFileLookup=True, **_TOLERANT_READ_OPTIONS)
        current_files_df = reader.load(
            [files.escape_glob(unquote(directory)) for directory in updated_dirs]
        )
        tracked_files_df = stored.filter(col("folder").isin(updated_dirs)).select(
            "file_path"
        )
        removed_files_df = tracked_files_df.subtract(
            current_files_df.select("_metadata.file_path")
        )
        stored = stored.join(removed_files_df, "file_path", "left_anti")
    return stored.unionByName(new)


def _summarize(totals: DataFrame) -> DataFrame:
    return totals.groupBy("operator").agg(
        F.sum("lake_rows").alias("lake_rows"),
        try_divide(F.sum("signal_sum"), F.sum("signal_count")).alias("avg_signal"),
        try_divide(F.sum("precision_sum"), F.sum("precision_count")).alias(
            "avg_precission"
        ),
        F.min("min_signal").alias("min_signal"),
        F.max("max_signal").alias("max_signal"),
        F.sum("count_status").alias("count_status"),
    )
