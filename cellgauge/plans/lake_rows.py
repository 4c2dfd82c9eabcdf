"""Queries on ``kpi_lake``: hourly lake rows with their source file and ingest hour."""

from pyspark.sql import DataFrame, SparkSession

from cellgauge.jobs import lake_maintenance
from cellgauge.operators import charts, lake_health, profile, sketches
from cellgauge.operators.bootstrap import bootstrap_intervals
from cellgauge.plans import duck
from cellgauge.plans.catch_up import prepare_catch_up
from cellgauge.schema import LAKE_MEASURES
from cellgauge.sources import files
from cellgauge.sources.catalog import register_lake, run_sql, temporary_name
from cellgauge.sources.hourly_lake import to_stored_names, write_hourly_partitions
from cellgauge.sources.kpi_lake import read_kpi_lake
from cellgauge.sources.tables import load_table
from cellgauge.streaming.lake_summary import read_lake_summary, start_lake_summary
from cellgauge.workspace import new_scratch_path

_MEAN_SIGNAL_QUESTION = """
SELECT operator,
       avg(`avg_signal_#0`) FILTER (WHERE abs(`avg_signal_#0`) < double('inf')) AS avg_signal
FROM {table}
GROUP BY operator
"""
_FINITE_LAKE = f"""(
    SELECT * REPLACE (
        {duck.finite_or_null("avg_signal")} AS avg_signal,
        {duck.finite_or_null("avg_precission")} AS avg_precission
    ) FROM kpi_lake
)"""
_MEASURES = f"""(
    FROM (SELECT * REPLACE (count_status::DOUBLE AS count_status) FROM {_FINITE_LAKE})
    UNPIVOT INCLUDE NULLS (y FOR measure_name IN (avg_signal, avg_precission, count_status))
)"""
_QUARTILES = """
    quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75
"""


def _load_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "kpi_lake")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's row count, column count and uncompressed size."""
    return profile.overview(_load_lake(spark, data_dir))


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS row_count, 10 AS column_count,
       (32 * count(*) + 8 * (count(avg_signal) + count(avg_precission))
        + coalesce(sum(strlen(concat(operator, postal_code))), 0))::BIGINT AS data_bytes
FROM kpi_lake
"""


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each measure."""
    return profile.column_statistics(_load_lake(spark, data_dir).select(*LAKE_MEASURES))


COLUMN_STATISTICS_SQL = f"""
SELECT measure_name AS column_name, count(y) AS value_count, avg(y) AS mean_value,
       stddev_samp(y) AS stddev_value, min(y) AS min_value, {_QUARTILES}, max(y) AS max_value
FROM {_MEASURES} GROUP BY ALL
"""


def bar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum signal by postal code for a stacked bar chart."""
    return charts.bar_totals(_load_lake(spark, data_dir), "postal_code", "avg_signal")


BAR_TOTALS_SQL = f"""
SELECT postal_code, sum(avg_signal) AS y_total,
       sum(avg_signal) FILTER (avg_signal > 0) AS positive_total,
       sum(avg_signal) FILTER (avg_signal < 0) AS negative_total
FROM {_FINITE_LAKE} GROUP BY postal_code
"""


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of GPS precision per operator."""
    return charts.box_statistics(
        _load_lake(spark, data_dir), "operator", "avg_precission"
    )


BOX_STATISTICS_SQL = f"""
WITH points AS (SELECT operator, avg_precission AS y FROM kpi_lake WHERE isfinite(y)),
boxes AS (SELECT operator, count(*) AS value_count, {_QUARTILES} FROM points GROUP BY operator)
SELECT * EXCLUDE (y, inside), min(y) FILTER (inside) AS lower_whisker,
       max(y) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT boxes.*, y, greatest(p25 - y, y - p75) <= 1.5 * (p75 - p25) + 1e-9 AS inside
    FROM boxes JOIN points ON boxes.operator IS NOT DISTINCT FROM points.operator
)
GROUP BY ALL
"""


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean status count and precision per operator, with 95% confidence intervals."""
    return charts.category_means(
        _load_lake(spark, data_dir), "operator", ["count_status", "avg_precission"]
    )


def lake_operator_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered series of operator means per measure, with 95% confidence intervals."""
    return charts.line_series(_load_lake(spark, data_dir), "operator", LAKE_MEASURES)


LAKE_OPERATOR_CHARTS_SQL = f"""
SELECT operator, measure_name, dense_rank() OVER (ORDER BY operator) AS x_position,
       count(y) AS value_count, avg(y) AS mean_value,
       avg(y) - 1.96 * stddev_samp(y) / sqrt(count(y)) AS ci_low,
       avg(y) + 1.96 * stddev_samp(y) / sqrt(count(y)) AS ci_high
FROM {_MEASURES} WHERE operator IS NOT NULL GROUP BY operator, measure_name
"""
CATEGORY_MEANS_SQL = f"""
SELECT * EXCLUDE x_position FROM ({LAKE_OPERATOR_CHARTS_SQL}) WHERE measure_name <> 'avg_signal'
"""


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap intervals of mean GPS precision per operator, for error bars."""
    return bootstrap_intervals(
        _load_lake(spark, data_dir), "operator", "avg_precission"
    )


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of mean signal and mean precision per operator in a single pass."""
    return sketches.approx_quartiles(
        _load_lake(spark, data_dir), "operator", LAKE_MEASURES[:2]
    )


def approx_area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct area count per operator."""
    daily_sketches = lake_maintenance.update_daily_sketches(
        _load_lake(spark, data_dir), new_scratch_path(spark, "area-sketches")
    )
    return sketches.estimate_area_coverage(daily_sketches)


def lake_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or invalid keys and measures per ingest day."""
    return lake_health.audit_lake_quality(_load_lake(spark, data_dir))


LAKE_QUALITY_AUDIT_SQL = f"""
SELECT {duck.DAY_KEYS}, count(*) AS lake_rows, count(DISTINCT file_id) AS file_count,
       count(*) FILTER (coalesce(trim(operator, ' '), '') = '' OR operator = 'empty_values')
           AS missing_operator,
       count(*) FILTER (regexp_full_match(postal_code, '[0-9]{{5}}') IS NOT TRUE)
           AS bad_postal_code,
       count(*) FILTER (avg_signal IS NULL OR avg_precission IS NULL) AS missing_measure,
       count(*) FILTER (avg_signal NOT BETWEEN -140 AND -30) AS bad_signal,
       count(*) FILTER (avg_precission < 0) AS bad_precission,
       count(*) FILTER (count_status <= 0) AS no_status
FROM {_FINITE_LAKE} GROUP BY ALL
"""


def lake_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the lake's hourly partitions."""
    return lake_health.missing_hours(_load_lake(spark, data_dir))


LAKE_MISSING_HOURS_SQL = """
SELECT present + INTERVAL 1 HOUR AS gap_start, lead(present) OVER (ORDER BY present) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
    SELECT DISTINCT try(make_timestamp(ingest_year, ingest_month, ingest_day, ingest_hour, 0, 0))
        AS present
    FROM kpi_lake WHERE ingest_year BETWEEN 1 AND 9999 AND ingest_hour BETWEEN 0 AND 23
)
QUALIFY missing_hours > 0
"""


def lake_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the lake into a daily history table and return it."""
    return lake_maintenance.update_daily_rollups(
        _load_lake(spark, data_dir), new_scratch_path(spark, "daily-history")
    )


LAKE_DAILY_ROLLUP_SQL = f"""
SELECT {duck.DAY_KEYS}, operator, postal_code, count(*) AS lake_rows,
       count(DISTINCT ingest_hour) AS active_hours, avg(lake.avg_signal) AS avg_signal,
       avg(avg_precission) AS avg_precission, min(lake.avg_signal) AS worst_signal,
       sum(count_status)::BIGINT AS count_status
FROM {_FINITE_LAKE} AS lake GROUP BY ALL
"""


def lake_drop_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake without replayed batches and return each file's deduplication status."""
    return lake_maintenance.drop_replayed_files(
        _load_lake(spark, data_dir), new_scratch_path(spark, "clean-lake")
    )


LAKE_DROP_REPLAYED_BATCHES_SQL = """
SELECT file_id, len(content) AS lake_rows, min(file_id) OVER (PARTITION BY content) AS kept_file_id,
       kept_file_id <> file_id AS is_replay
FROM (
    SELECT file_id,
           list_sort(list((operator, postal_code, avg_signal, avg_precission, count_status)))
               AS content
    FROM kpi_lake GROUP BY file_id
)
"""


def lake_backfill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the lake from the retained stream and report the outcome per hour."""
    existing_df = _load_lake(spark, data_dir)
    lake_path = new_scratch_path(spark, "backfilled-lake")
    write_hourly_partitions(to_stored_names(existing_df), lake_path)
    lake_maintenance.backfill(load_table(spark, data_dir, "stream_records"), lake_path)
    return lake_maintenance.summarize_backfill(
        existing_df, read_kpi_lake(spark, lake_path)
    )


LAKE_BACKFILL_HOURS_SQL = f"""
WITH old AS (
    SELECT {duck.HOUR_KEYS}, count(*) AS lake_rows, sum(count_status) AS statuses
    FROM kpi_lake GROUP BY ALL
), new AS (
    SELECT year(batch_start)::INT AS ingest_year, month(batch_start)::INT AS ingest_month,
           day(batch_start)::INT AS ingest_day, hour(batch_start)::INT AS ingest_hour,
           count(*) AS lake_rows, sum(count_status) AS statuses
    FROM {duck.BATCH_ROWS} GROUP BY ALL
)
SELECT {duck.HOUR_KEYS},
       CASE WHEN new.lake_rows IS NULL THEN 'kept'
            WHEN old.lake_rows IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       coalesce(new.lake_rows, old.lake_rows) AS lake_rows,
       coalesce(new.statuses, old.statuses)::BIGINT AS count_status
FROM old FULL JOIN new USING ({duck.HOUR_KEYS})
"""


def sql_over_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a copy of the lake as a catalog table and query mean signal per operator in SQL."""
    lake_df = to_stored_names(_load_lake(spark, data_dir))
    scratch_dir = new_scratch_path(spark, "sql")
    lake_path = files.join(scratch_dir, "lake")
    result_path = files.join(scratch_dir, "result")
    write_hourly_partitions(lake_df, lake_path)
    with temporary_name(spark) as table_name:
        register_lake(spark, table_name, lake_path, lake_df.schema)
        return run_sql(
            spark, _MEAN_SIGNAL_QUESTION.format(table=table_name), result_path
        )


SQL_OVER_LAKE_SQL = f"""
SELECT operator, avg(avg_signal) AS avg_signal FROM {_FINITE_LAKE} GROUP BY operator
"""


def stream_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake as a stream and return the latest published operator summary."""
    job = prepare_catch_up(spark, data_dir, "kpi_lake", "lake-summary")
    start_lake_summary(
        spark, job.source, job.output, job.run, stored_names=False
    ).awaitTermination()
    return read_lake_summary(spark, job.output)


STREAM_LAKE_REFRESH_SQL = f"""
SELECT operator, count(*) AS lake_rows, avg(lake.avg_signal) AS avg_signal,
       avg(avg_precission) AS avg_precission, min(lake.avg_signal) AS min_signal,
       max(lake.avg_signal) AS max_signal, sum(count_status)::BIGINT AS count_status
FROM {_FINITE_LAKE} AS lake GROUP BY operator
"""
