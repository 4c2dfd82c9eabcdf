"""Config-driven aggregation, defined by grouping keys and (column, aggregate name) pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from cellgauge.functions.columns import column, columns, not_null
from cellgauge.functions.measures import measure
from cellgauge.operators.joins import null_safe_join
from cellgauge.operators.quantiles import exact_quantiles

# Built-in single-column Spark aggregates that scale to groups of any size.
SPARK_AGGREGATES = frozenset("""
    any_value approx_count_distinct avg bit_and bit_or bit_xor bool_and bool_or count
    countDistinct count_distinct count_if every first kurtosis last max mean min product skewness
    some std stddev stddev_pop stddev_samp sum sum_distinct try_avg try_sum var_pop var_samp
    variance
    """.split())

_RESULT_NAME_TEMPLATES = {
    "plain": "{function}_{name}",
    "indexed": "{function}_{name}_#{position}",
}


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_specs: Sequence[tuple[str, str]],
    naming: str = "plain",
) -> DataFrame:
    """Group by ``keys`` and apply each ``(column, aggregate)`` pair; without keys, return one row.

    An aggregate is one of ``SPARK_AGGREGATES``, ``median`` or ``mode``, and ``("*", "count")``
    counts rows. Output columns are named like ``avg_signal``, or with ``naming="indexed"`` like
    ``avg_signal_#0``, matching the lake schema.
    """
    # Spark's built-in median and mode hold all of a group's distinct values in one task.
    distributed_aggs = {"median": _median, "mode": _mode}
    supported = sorted({*SPARK_AGGREGATES, *distributed_aggs})
    if unknown := [function for _, function in agg_specs if function not in supported]:
        raise ValueError(
            f"unknown aggregate {unknown[0]!r}; choose from {', '.join(supported)}"
        )
    if naming not in _RESULT_NAME_TEMPLATES:
        raise ValueError(f"naming must be 'plain' or 'indexed', not {naming!r}")
    template = _RESULT_NAME_TEMPLATES[naming]
    specs_by_label = {
        template.format(function=function, name=name, position=position): (
            name,
            function,
        )
        for position, (name, function) in enumerate(agg_specs)
    }
    builtin_exprs = [
        getattr(F, function)(lit(1) if name == "*" else column(name)).alias(label)
        for label, (name, function) in specs_by_label.items()
        if function in SPARK_AGGREGATES
    ]
    # A constant join key lets a global aggregate's single row be joined like a grouped result.
    result = df.groupBy(*columns(keys)).agg(lit(0).alias("_all"), *builtin_exprs)
    keyed_df = df.withColumn("_all", lit(0))
    join_keys = ["_all", *keys]
    for label, (name, function) in specs_by_label.items():
        if function in distributed_aggs:
            result = null_safe_join(
                result,
                distributed_aggs[function](keyed_df, join_keys, name, label),
                join_keys,
                "left",
            )
    return result.select(*columns([*keys, *specs_by_label]))


def _median(df: DataFrame, keys: list[str], name: str, label: str) -> DataFrame:
    values = df.select(
        struct(*columns(keys)).alias("group"), measure(df, name).alias("value")
    )
    return exact_quantiles(values, ["group"], {label: 0.5}).select(
        "group.*", column(label)
    )


def _mode(df: DataFrame, keys: list[str], name: str, label: str) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the smallest value."""
    counts = (
        df.filter(not_null(name))
        .groupBy(*columns(keys), column(name).alias("_value"))
        .agg((-count("*")).alias("_rarity"))
    )
    most_frequent = F.min(struct("_rarity", "_value"))["_value"]
    return counts.groupBy(*columns(keys)).agg(most_frequent.alias(label))
