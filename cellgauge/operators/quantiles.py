"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all of a group's distinct values in one task's memory. This module
counts and ranks them across tasks, keeping only the two values adjacent to each quantile.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    percentile,
    percentile_approx,
    when,
)

from cellgauge.functions.columns import columns
from cellgauge.operators.joins import LookupTable, null_safe_join
from cellgauge.operators.ordering import running_total
from cellgauge.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Spark's ``percentile`` is used only if no group has more values than this.
SMALL_GROUP = 20_000
# Larger groups get quantile bounds from a sketch with relative rank error <= 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class Histogram:
    """Frequency of each non-null ``value`` per group, held in at most ``rows`` rows."""

    counts: DataFrame
    keys: Sequence[str]
    rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], value: Column) -> "Histogram":
        """Build and materialize a histogram of ``df``, with the counts in ``frequency``."""
        counts_df = df.groupBy(*columns(keys), value.alias("value")).agg(
            count("*").alias("frequency")
        )
        materialized_df = materialize(counts_df.filter(col("value").isNotNull()))
        return cls(materialized_df, keys, materialized_df.count())

    def ranked(self) -> DataFrame:
        """Add the cumulative frequency (``running_total``) and group size (``group_total``)."""
        return running_total(
            self.counts, self.keys, "value", col("frequency"), self.rows
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's ``value_count`` and one quantile column per named probability.

        Quantile ``p`` interpolates linearly at position ``p * (n - 1)`` of the sorted values.
        """
        return (
            self.ranked()
            .groupBy(*columns(self.keys))
            .agg(
                F.sum("frequency").alias("value_count"),
                *(
                    _interpolate_quantile(probability).alias(name)
                    for name, probability in probabilities.items()
                ),
            )
        )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute :meth:`Histogram.quantiles` of ``value``, shuffling about 1% of a large group.

    The first pass counts each group and bounds each quantile using a sketch with bounded rank
    error. The second collapses the values between those intervals, which preserves the ranks
    inside them. The extra aggregates in ``also`` are computed without an additional pass.
    """
    value, bounds = col("value"), col("_edges")
    df = df.filter(value.isNotNull())
    grouped = df.groupBy(*columns(keys))
    value_count = count("*").alias("value_count")
    margins = (-4 / SKETCH_ACCURACY, 4 / SKETCH_ACCURACY)
    bound_probs = [
        min(max(p + margin, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for margin in margins
    ]
    bounds_expr = percentile_approx(value, bound_probs, SKETCH_ACCURACY).alias("_edges")
    summary_df = grouped.agg(value_count, bounds_expr, *also)
    if also:
        summary_df = materialize(summary_df)
    large_groups_df = summary_df.filter(col("value_count") > SMALL_GROUP)
    bounds_lookup = LookupTable(large_groups_df.select(*columns(keys), bounds), keys)
    if not bounds_lookup.size_bytes:
        percentiles = percentile(value, list(probabilities.values()))
        return grouped.agg(
            value_count,
            *(percentiles[i].alias(name) for i, name in enumerate(probabilities)),
            *also,
        )

    # Clamp each value to the last interval whose lower bound is at or below it.
    clamp_exprs = [
        when(value >= bounds[i], least(value, bounds[i + 1]))
        for i in range(0, len(bound_probs), 2)
    ]
    clamped_value = coalesce(*reversed(clamp_exprs), bounds[0], value)
    quantiles_df = Histogram.of(
        bounds_lookup.attach(df, "left"), keys, clamped_value
    ).quantiles(probabilities)
    return (
        null_safe_join(quantiles_df, summary_df.drop("value_count", "_edges"), keys)
        if also
        else quantiles_df
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("group_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("running_total") > index, col("value").cast("double")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
