"""Bootstrap confidence intervals for group means, without a pass over the data per resample.

Each group's sorted values are summed into bins that hold one value at the extremes and widen
towards the median. Resampling the bins preserves the effect of skew and outliers on the bootstrap
distribution of the mean, and loses under 1% of its variance. The number of bins grows
logarithmically with group size: about 3,000 for a trillion values.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    least,
    log,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from cellgauge.functions.columns import column
from cellgauge.functions.measures import measure
from cellgauge.operators.quantiles import Histogram

# Maximum bin width, as a fraction of the bin's rank distance from the nearer extreme.
_BIN_WIDTH = 1 / 64


def bootstrap_intervals(
    df: DataFrame,
    x: str,
    y: str,
    min_values: int = 30,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the mean of ``y`` and its percentile bootstrap interval for each non-null ``x``.

    Only finite values are used, and groups with fewer than ``min_values`` of them are dropped.
    """
    non_null_df = df.where(column(x).isNotNull()).withColumn("_x", column(x))
    ranked_df = Histogram.of(non_null_df, ["_x"], measure(df, y)).ranked()
    bins = (
        ranked_df.where(col("group_total") >= min_values)
        .groupBy("_x", _rank_bin().alias("bin"))
        .agg(
            F.sum("frequency").alias("size"),
            F.sum(col("value") * col("frequency")).alias("total"),
        )
    )
    groups = bins.groupBy("_x").agg(
        sort_array(collect_list(struct("bin", "size", "total"))).alias("bins")
    )

    @pandas_udf("value_count bigint, mean_value double, ci_low double, ci_high double")
    def compute_interval(bin_sizes: pd.Series, bin_totals: pd.Series) -> pd.DataFrame:
        results = []
        for sizes, totals in zip(bin_sizes, bin_totals):
            count = sizes.sum()
            draws = np.random.default_rng(seed).multinomial(
                count, sizes / count, resamples
            )
            means = (draws * (totals / sizes)).sum(axis=1) / count
            bounds = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
            results.append((count, totals.sum() / count, *bounds))
        return pd.DataFrame(
            results, columns=["value_count", "mean_value", "ci_low", "ci_high"]
        )

    intervals = groups.select(
        "_x", compute_interval("bins.size", "bins.total").alias("interval")
    )
    return intervals.select(col("_x").alias(x), "interval.*")


def _rank_bin() -> Column:
    """Return a value's bin index, based on the log of its midrank from the nearer extreme."""
    rank_asc = col("running_total") - (col("frequency") - 1) / 2
    rank_desc = col("group_total") + 1 - rank_asc
    bin_index = floor(log(least(rank_asc, rank_desc)) / _BIN_WIDTH) + 1
    return when(rank_asc <= rank_desc, -bin_index).otherwise(bin_index)
