"""Signal trends. Readings are pre-aggregated by hour, so windows run over hourly rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds

from cellgauge.functions.columns import not_null
from cellgauge.functions.time import HOUR, time_bucket_index
from cellgauge.operators.cleaning import deduplicate_readings


def hourly_signal(readings_df: DataFrame) -> DataFrame:
    """Return the reading count and ``signal_sum`` per operator and ``hour`` since the epoch."""
    valid_df = readings_df.filter(not_null("measured_at", "signal_strength"))
    hour = time_bucket_index(col("measured_at"), HOUR).alias("hour")
    return (
        deduplicate_readings(valid_df, "operator", hour, "signal_strength")
        .groupBy("operator", "hour")
        .agg(
            count("*").alias("readings"),
            F.sum(col("signal_strength").cast("double")).alias("signal_sum"),
        )
    )


def hourly_trend(readings_df: DataFrame) -> DataFrame:
    """Return each operator's hourly mean signal with its 24-hour rolling mean and 24-hour lag."""
    operator_window = Window.partitionBy("operator").orderBy("hour")

    def compute_window_mean(start_offset: int, end_offset: int):
        range_window = operator_window.rangeBetween(start_offset, end_offset)
        return F.sum("signal_sum").over(range_window) / F.sum("readings").over(
            range_window
        )

    return hourly_signal(readings_df).select(
        "operator",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "readings",
        (col("signal_sum") / col("readings")).alias("avg_signal"),
        compute_window_mean(-23, 0).alias("avg_signal_24h"),
        compute_window_mean(-24, -24).alias("previous_day_signal"),
    )
