"""Aggregation of stream records into per-batch KPI totals, shared by streaming and backfill jobs.

A batch is the records that arrived in one 100-second time bucket, so the lake's content does not
depend on when a job ran or how its input was split into micro-batches.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from cellgauge.functions.measures import parse_measure
from cellgauge.functions.time import time_bucket_start
from cellgauge.operators.records import parse_non_empty_records
from cellgauge.operators.totals import merge_totals_exprs, aggregate_kpi_totals
from cellgauge.schema import (
    AREA_KEYS,
    BATCH_SECONDS,
    LOG_FIELD_MAPPING,
    RecordFieldMapping,
)

BATCH_KEYS = ("batch_start", *AREA_KEYS)
PANEL_KEYS = ("panel", *AREA_KEYS, "status")
PANEL_INPUTS = (
    "signal_sum",
    "signal_count",
    "precision_sum",
    "precision_count",
    "statuses",
)


def status_totals(
    records: DataFrame,
    mappings: Sequence[RecordFieldMapping] = (LOG_FIELD_MAPPING,),
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate non-empty records by batch, area, status and any extra keys in ``per``.

    Each field takes the first non-null value across ``mappings``. Fields are parsed as strings,
    because some producers quote their numbers.
    """

    def source_cols(field: str) -> list[Column]:
        return [col("record")[getattr(mapping, field)] for mapping in mappings]

    field_names = dict.fromkeys(
        name for mapping in mappings for name in astuple(mapping)
    )
    parsed_df = parse_non_empty_records(records, list(field_names)).select(
        *per,
        time_bucket_start(col("arrived_at"), BATCH_SECONDS).alias("batch_start"),
        *(
            coalesce(*source_cols(field)).alias(field)
            for field in (*AREA_KEYS, "status")
        ),
        coalesce(*map(parse_measure, source_cols("signal"))).alias(
            LOG_FIELD_MAPPING.signal
        ),
        coalesce(*map(parse_measure, source_cols("precision"))).alias(
            LOG_FIELD_MAPPING.precision
        ),
    )
    return aggregate_kpi_totals(parsed_df, [*BATCH_KEYS, "status", *per])


def batch_totals(totals_by_status: DataFrame) -> DataFrame:
    """Roll up :func:`status_totals` per batch and area, collecting the counts into ``statuses``."""
    status_count = struct("status", col("row_count").alias("records"))
    statuses = sort_array(collect_list(status_count)).alias("statuses")
    return totals_by_status.groupBy(*BATCH_KEYS).agg(*merge_totals_exprs(), statuses)


def panel_contributions(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode lake rows into ``record_count`` and ``total`` contributions to the three KPI tables.

    Rows stored without their totals cannot produce exact means, so they contribute nothing.
    """
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")

    def build_contribution(*values: Column) -> Column:
        field_names = [*PANEL_KEYS, "record_count", "total"]
        return struct(*(value.alias(name) for value, name in zip(values, field_names)))

    def build_measure_contribution(name: str) -> Column:
        totals = col(f"{name}_count"), col(f"{name}_sum")
        return build_contribution(
            lit(name), col("operator"), null_string, null_string, *totals
        )

    def build_status_contribution(status_count: Column) -> Column:
        keys = null_string, col("postal_code"), status_count["status"]
        return build_contribution(
            lit("status"), *keys, status_count["records"], null_double
        )

    measures = array(
        build_measure_contribution("signal"), build_measure_contribution("precision")
    )
    return lake.select(
        *keep,
        inline(concat(measures, transform("statuses", build_status_contribution))),
    )


def kpi_panels(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`panel_contributions` into one table of signal, precision and status KPIs."""
    count = F.sum("record_count")
    return parts.groupBy(*PANEL_KEYS).agg(
        count.alias("record_count"),
        try_divide(F.sum("total"), count).alias("mean_value"),
    )
