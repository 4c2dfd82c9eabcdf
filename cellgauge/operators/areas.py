"""Rankings of carriers and postal areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, rank

from cellgauge.functions.columns import all_of
from cellgauge.functions.text import has_value, is_disconnected
from cellgauge.operators.ordering import top_n_per_group
from cellgauge.operators.totals import aggregate_kpi_totals, mean_signal_expr
from cellgauge.schema import AREA_KEYS


def rank_operators(logs: DataFrame) -> DataFrame:
    """Rank the carriers in each postal code by mean signal, and include the area's overall mean.

    Means equal to six decimal places share a rank. Each window partition has one row per carrier.
    """
    valid_df = logs.filter(all_of(has_value(col(key)) for key in AREA_KEYS))
    totals = aggregate_kpi_totals(valid_df, AREA_KEYS).filter(col("signal_count") > 0)
    area_window = Window.partitionBy("postal_code")
    area_mean = F.sum("signal_sum").over(area_window) / F.sum("signal_count").over(
        area_window
    )
    rank_window = area_window.orderBy(F.round(mean_signal_expr(), 6).desc())
    return totals.select(
        "postal_code",
        "operator",
        col("signal_count").alias("row_count"),
        mean_signal_expr().alias("avg_signal"),
        area_mean.alias("area_avg_signal"),
        rank().over(rank_window).cast("bigint").alias("signal_rank"),
    )


def find_worst_areas(logs: DataFrame, top_n: int = 10, min_rows: int = 10) -> DataFrame:
    """Return each carrier's ``top_n`` postal codes with the highest share of disconnected handsets.

    An area needs at least ``min_rows`` rows, so that a single bad report cannot rank first.
    """
    valid_df = logs.filter(
        all_of(has_value(col(name)) for name in (*AREA_KEYS, "status"))
    )
    areas = (
        valid_df.groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_disconnected(col("status"))).alias("disconnected_count"),
        )
        .filter((col("row_count") >= min_rows) & (col("disconnected_count") > 0))
        .withColumn("disconnected_share", col("disconnected_count") / col("row_count"))
    )
    sort_order = [desc("disconnected_share"), desc("row_count"), asc("postal_code")]
    return top_n_per_group(areas, ["operator"], sort_order, top_n, "area_rank").select(
        *AREA_KEYS, "area_rank", "row_count", "disconnected_count", "disconnected_share"
    )
