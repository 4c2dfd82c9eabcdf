"""Signal anomaly detection by median absolute deviation (MAD) per carrier and area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellgauge.operators.cleaning import select_area_signals
from cellgauge.operators.joins import LookupTable
from cellgauge.operators.quantiles import Histogram
from cellgauge.schema import AREA_KEYS


def find_anomalies(
    readings: DataFrame, max_deviations: float = 5, min_readings: int = 10
) -> DataFrame:
    """Return the readings more than ``max_deviations`` MADs from their area's median.

    Areas with fewer than ``min_readings`` readings or a zero MAD are skipped. Both medians are
    exact and computed from signal histograms, so their cost does not grow with an area's row count.
    """
    histogram = Histogram.of(
        select_area_signals(readings).distinct(), AREA_KEYS, col("signal_strength")
    )
    medians = histogram.quantiles({"median_signal": 0.5}).filter(
        col("value_count") >= min_readings
    )
    group_keys = [*AREA_KEYS, "median_signal"]
    deviation_counts = (
        LookupTable(medians.drop("value_count"), AREA_KEYS)
        .attach(histogram.counts)
        .groupBy(*group_keys, F.abs(col("value") - col("median_signal")).alias("value"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    area_stats = Histogram(deviation_counts, group_keys, histogram.rows).quantiles(
        {"median_deviation": 0.5}
    )
    stats_lookup = LookupTable(
        area_stats.filter(col("median_deviation") > 0).drop("value_count"), AREA_KEYS
    )
    abs_deviation = F.abs(col("signal_strength") - col("median_signal"))
    is_anomaly = abs_deviation > col("median_deviation") * max_deviations
    return (
        stats_lookup.attach(select_area_signals(readings)).filter(is_anomaly).distinct()
    )
