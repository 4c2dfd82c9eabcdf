"""Batch jobs for profiling, KPI reporting and validation of raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, grouping

from cellgauge.operators.cleaning import cast_measures, failed_checks
from cellgauge.operators.profile import (
    describe_text,
    preview,
    schema_report,
    value_counts,
)
from cellgauge.schema import LOG_CATEGORICAL_FIELDS, LOG_FIELDS
from cellgauge.sources.csv_logs import read_logs
from cellgauge.sources.tables import write_and_reload, write_and_reload_all, write_table
from cellgauge.workspace import materialize


def profile_logs(
    spark: SparkSession, csv_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Profile CSV logs, treating every field as a string.

    Writes these tables under ``output_path`` and returns them: ``schema``, ``preview``,
    ``categories`` (observed networks, operators and activities) and ``fields`` (field statistics).
    """
    logs_df = read_logs(spark, csv_path)
    counts_df = materialize(value_counts(logs_df, LOG_FIELDS))
    tables = {
        "schema": schema_report(logs_df.select(*LOG_FIELDS)),
        "preview": preview(logs_df),
        "categories": counts_df.filter(
            col("column_name").isin(*LOG_CATEGORICAL_FIELDS)
        ),
        "fields": describe_text(counts_df, LOG_FIELDS),
    }
    return write_and_reload_all(tables, output_path)


def report_kpis(
    spark: SparkSession, csv_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Compute all KPIs in a single pass over the CSV log records.

    Writes these tables under ``output_path`` and returns them: ``avg_signal``, ``avg_precision``,
    ``status_counts`` and ``operator_kpis`` (both means for each non-null operator).
    """
    grouping_sets = [["operator"], ["postal_code", "status"]]
    kpis_df = materialize(
        cast_measures(read_logs(spark, csv_path))
        .groupingSets(grouping_sets, "operator", "postal_code", "status")
        .agg(
            (grouping("operator") == 0).alias("per_operator"),
            avg("signal").alias("avg_signal_strength"),
            avg("precission").alias("avg_gps_precision"),
            count("*").alias("status_count"),
        )
    )
    operator_means_df = kpis_df.filter("per_operator").select(
        "operator", "avg_signal_strength", "avg_gps_precision"
    )
    tables = {
        "avg_signal": operator_means_df.drop("avg_gps_precision"),
        "avg_precision": operator_means_df.drop("avg_signal_strength"),
        "status_counts": kpis_df.filter("NOT per_operator").select(
            *grouping_sets[1], "status_count"
        ),
        "operator_kpis": operator_means_df.filter(col("operator").isNotNull()),
    }
    return write_and_reload_all(tables, output_path)


def validate_logs(
    logs_df: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows with numeric measures to ``accepted_path`` and return the invalid rows.

    Invalid rows are written to ``quarantine_path`` unchanged, with ``reasons``, for later repair.
    """
    checked_df = logs_df.withColumn("reasons", failed_checks(logs_df))
    is_valid = col("reasons") == ""
    write_table(
        cast_measures(checked_df.filter(is_valid).drop("reasons")), accepted_path
    )
    return write_and_reload(checked_df.filter(~is_valid), quarantine_path)
