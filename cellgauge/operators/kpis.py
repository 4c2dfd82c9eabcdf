"""Network KPIs: signal and GPS precision per carrier, and status counts per postal code.

Each takes a :class:`RecordFieldMapping`, so logs and typed readings share the same code. All use
partial aggregation, so a skewed carrier or area sends only one row per task into the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, grouping_id, lit, struct

from cellgauge.functions.measures import measure
from cellgauge.functions.text import has_value, normalize_name
from cellgauge.operators.aggregate import aggregate
from cellgauge.operators.cleaning import cast_measures, deduplicate_readings
from cellgauge.operators.totals import (
    merge_totals_exprs,
    aggregate_kpi_totals,
    mean_precision_expr,
    mean_signal_expr,
    reading_kpi_exprs,
)
from cellgauge.schema import (
    AREA_KEYS,
    LOG_FIELD_MAPPING,
    READING_FIELD_MAPPING,
    RecordFieldMapping,
)


def avg_signal(
    df: DataFrame, mapping: RecordFieldMapping = LOG_FIELD_MAPPING
) -> DataFrame:
    """Return the mean signal strength per operator; null operators form their own group."""
    return df.groupBy(mapping.operator).agg(_signal_kpi(df, mapping))


def avg_precision(
    df: DataFrame, mapping: RecordFieldMapping = LOG_FIELD_MAPPING
) -> DataFrame:
    """Return the mean GPS precision per operator; null operators form their own group."""
    return df.groupBy(mapping.operator).agg(_precision_kpi(df, mapping))


def operator_kpis(
    df: DataFrame, mapping: RecordFieldMapping = LOG_FIELD_MAPPING
) -> DataFrame:
    """Return the mean signal and GPS precision per non-null operator.

    Equivalent to an inner join of the two KPIs, but computed in a single pass.
    """
    non_null_df = df.filter(col(mapping.operator).isNotNull())
    return non_null_df.groupBy(mapping.operator).agg(
        _signal_kpi(df, mapping), _precision_kpi(df, mapping)
    )


def status_counts(
    df: DataFrame,
    mapping: RecordFieldMapping = LOG_FIELD_MAPPING,
    per: Sequence[str | Column] = (),
) -> DataFrame:
    """Count rows by postal code, status (including null) and any extra keys in ``per``."""
    return df.groupBy(*per, mapping.postal_code, mapping.status).agg(
        F.count("*").alias("status_count")
    )


def area_kpis(
    df: DataFrame,
    mapping: RecordFieldMapping = LOG_FIELD_MAPPING,
    naming: str = "plain",
) -> DataFrame:
    """Return the mean signal, mean precision and status count per operator and postal code."""
    agg_specs = [
        (mapping.signal, "avg"),
        (mapping.precision, "avg"),
        (mapping.status, "count"),
    ]
    typed_df = cast_measures(df, [mapping.signal, mapping.precision])
    return aggregate(
        typed_df, [mapping.operator, mapping.postal_code], agg_specs, naming
    )


def kpi_breakdown(
    df: DataFrame, keys: Sequence[str], mapping: RecordFieldMapping = LOG_FIELD_MAPPING
) -> DataFrame:
    """Compute the KPIs for every subset of ``keys`` using a cube.

    ``totalled`` is the grouping ID: one bit set per rolled-up key, the first key most significant.
    The cube runs over pre-aggregated totals, so raw rows are aggregated once, not once per subset.
    """
    cube = aggregate_kpi_totals(df, keys, mapping).cube(*keys)
    return cube.agg(
        grouping_id().cast("int").alias("totalled"), *merge_totals_exprs()
    ).select(
        "totalled",
        *keys,
        "row_count",
        mean_signal_expr().alias("avg_signal"),
        mean_precision_expr().alias("avg_precission"),
        "count_status",
    )


def regional_kpis(
    readings: DataFrame, start: datetime, end: datetime, region: str
) -> DataFrame:
    """Return operator KPIs for readings in ``[start, end)`` with postal code prefix ``region``."""
    measured_at = col("measured_at")
    filtered_df = readings.filter(
        (measured_at >= lit(start))
        & (measured_at < lit(end))
        & col("postal_code").startswith(region)
    )
    deduplicated_df = deduplicate_readings(
        filtered_df, *AREA_KEYS, "signal_strength", "gps_precision", "network_status"
    )
    area_totals = aggregate_kpi_totals(
        deduplicated_df, AREA_KEYS, READING_FIELD_MAPPING
    )
    totals = area_totals.groupBy("operator").agg(
        F.count("*").alias("postal_codes"), *merge_totals_exprs()
    )
    count, *means = reading_kpi_exprs()
    return totals.select("operator", count, "postal_codes", *means)


def merge_operator_spellings(
    df: DataFrame, mapping: RecordFieldMapping = LOG_FIELD_MAPPING
) -> DataFrame:
    """Return the signal KPI per carrier, merging names that differ in case, spaces or Unicode form.

    ``display_name`` is the most frequent spelling, with ties broken lexicographically.
    """
    name = col(mapping.operator)
    spellings = aggregate_kpi_totals(df, [name], mapping).withColumn(
        "operator_key", normalize_name(name)
    )
    most_frequent = F.min(
        struct((-col("row_count")).alias("rarity"), name.alias("name"))
    )["name"]
    return (
        spellings.filter(has_value(col("operator_key")))
        .groupBy("operator_key")
        .agg(
            most_frequent.alias("display_name"),
            F.count("*").alias("spellings"),
            *merge_totals_exprs(),
        )
        .select(
            "operator_key",
            "display_name",
            "spellings",
            "row_count",
            mean_signal_expr().alias("avg_signal_strength"),
        )
    )


def _signal_kpi(df: DataFrame, mapping: RecordFieldMapping) -> Column:
    return avg(measure(df, mapping.signal)).alias("avg_signal_strength")


def _precision_kpi(df: DataFrame, mapping: RecordFieldMapping) -> Column:
    return avg(measure(df, mapping.precision)).alias("avg_gps_precision")
