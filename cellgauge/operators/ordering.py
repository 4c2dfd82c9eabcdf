"""Row numbers, running totals and top-k within groups of any size.

A window processes each group in a single task. To handle skew, large inputs are first
range-partitioned on the sort column, so even a group with a third of all rows spans many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    pmod,
    rand,
    sort_array,
    split,
    substring,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, StringType, StructType

from cellgauge.functions.columns import column, columns
from cellgauge.workspace import get_shuffle_partitions

# Inputs up to this many rows use a plain window; larger ones are range-partitioned first.
ROWS_PER_TASK = 250_000

_MOST_SLICES = 10_000
# String range boundaries are sampled from the data and truncated to this many bytes.
_EDGE_BYTES = 512
_TEXTS_PER_EDGE = 10


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    amount: Column,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``running_total`` and ``group_total``, the cumulative and full group sums of ``amount``.

    ``order_by`` must be non-null and unique within each group. ``max_rows`` is an upper bound on
    the size of ``df`` and defaults to its count. A large ``df`` is scanned several times, so it
    should be materialized.
    """
    range_key, key_type = _range_partition_key(
        column(order_by), df.schema[order_by].dataType
    )
    boundaries = _compute_range_boundaries(
        df.select(range_key.alias("place")),
        df.count() if max_rows is None else max_rows,
    )
    if not boundaries:
        group_window = Window.partitionBy(*columns(keys)).orderBy(column(order_by))
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "running_total": _running_sum(amount, group_window),
                "group_total": F.sum(amount).over(unbounded_window),
            }
        )

    bucketed_df = df.withColumns(
        {
            "_slice": range_bucket_index(range_key, boundaries, key_type),
            "_amount": amount,
        }
    )
    bucket_keys = columns([*keys, "_slice"])
    group_window = Window.partitionBy(*columns(keys))
    bucket_total = F.sum("_amount")
    # Prepend an offset row to each bucket with the total of the group's preceding buckets.
    offsets_df = bucketed_df.groupBy(*bucket_keys).agg(
        (
            _running_sum(bucket_total, group_window.orderBy("_slice")) - bucket_total
        ).alias("_before"),
        F.sum(bucket_total).over(group_window).alias("_total"),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        isnull("_total"), column(order_by)
    )
    total_exprs = {
        "running_total": _running_sum(coalesce("_before", "_amount"), bucket_window),
        "group_total": _running_sum(col("_total"), bucket_window),
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(total_exprs)
        .filter(isnull("_total"))
        .drop("_slice", "_amount", "_before", "_total")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    name: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique column."""
    numbered_df = running_total(df, keys, order_by, lit(1), max_rows)
    return numbered_df.withColumnRenamed("running_total", name).drop("group_total")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_exprs: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group under a total ordering, ranked in ``rank_col``.

    Up to its window group limit threshold, Spark limits each task's rows before the shuffle.
    Above it, ranking within hash-salted subgroups first has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_exprs)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            column(rank_col) <= count
        )

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*columns(df.columns)), lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, *columns(keys), salt)
    return rank_and_limit(df, *columns(keys))


def range_bucket_index(value: Column, boundaries: Sequence, kind: str) -> Column:
    """Count the ascending ``boundaries`` <= ``value`` by binary search, as SQL type ``kind``."""
    boundary_strings = (
        split(lit(" ".join(map(str, boundaries))), " ") if boundaries else array()
    )
    boundary_array = boundary_strings.cast(f"array<{kind}>")
    steps = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        reaches_boundary = get(boundary_array, index + step - 1) <= value.cast(kind)
        return when(reaches_boundary, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


def _running_sum(amount: Column, window: WindowSpec) -> Column:
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_range_boundaries(places: DataFrame, row_count: int) -> list:
    """Return ``place`` values that split the rows about evenly, or [] if they fit in one task."""
    if row_count <= ROWS_PER_TASK:
        return []
    num_buckets = min(4 * get_shuffle_partitions(places.sparkSession), _MOST_SLICES)
    if isinstance(places.schema["place"].dataType, StringType):
        sample_df = (
            places.withColumn("lot", rand(0))
            .orderBy("lot")
            .limit(num_buckets * _TEXTS_PER_EDGE)
        )
        sorted_keys = sort_array(collect_list("place"))
        boundaries = sample_df.agg(
            F.filter(sorted_keys, lambda _, i: i % _TEXTS_PER_EDGE == 0)
        ).first()[0]
        return sorted(set(boundaries))
    boundaries = places.approxQuantile(
        "place", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    return sorted({boundary for boundary in boundaries if math.isfinite(boundary)})


def _range_partition_key(value: Column, kind: DataType) -> tuple[Column, str]:
    """Return a range partition key that is non-decreasing in ``value``, and its SQL type."""
    if isinstance(kind, StructType):
        return _range_partition_key(value[kind[0].name], kind[0].dataType)
    if isinstance(kind, StringType):
        return F.hex(substring(value.cast("binary"), 1, _EDGE_BYTES)), "string"
    if isinstance(kind, DateType):
        value = unix_date(value)
    return value.cast("double"), "double"
