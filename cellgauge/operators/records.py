"""Decoding and measuring stream records, whether they are read as a stream or as a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    map_keys,
    octet_length,
    sort_array,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cellgauge.functions.json import (
    blank_strings,
    is_empty_object,
    parse_payload,
    parsed_object,
)
from cellgauge.functions.measures import parse_measure
from cellgauge.functions.time import HOUR, parse_instant, slot_start
from cellgauge.schema import AREA_KEYS, BATCH_SECONDS, LOG_FIELDS, READING_FIELDS

TYPED_READING_SCHEMA = (
    "seq_no bigint, measured_at timestamp, received_at timestamp, operator string, "
    "signal_strength double, gps_precision double, network_status string, postal_code string"
)

_TEXT_MAP = MapType(StringType(), StringType())
_READ_AS = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
    "struct": _TEXT_MAP,
}


def with_record(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``record``: the payload's named fields as text, or null if it is not a JSON object.

    A missing field is null, and a value that is not a string gives its JSON text.
    """
    shape = StructType([StructField(name, StringType()) for name in names])
    return _with_object(records, shape)


def decode(records: DataFrame, names: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Each record's ``seq_no`` and fields; what cannot be decoded goes to ``corrupt_payload``."""
    corrupt = when(col("record").isNull(), col("payload")).alias("corrupt_payload")
    return with_record(records, names).select("seq_no", "record.*", corrupt)


def filled_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """:func:`with_record`, less corrupt records and those without a value in any field at all."""
    decoded = with_record(records.filter(~is_empty_object(col("payload"))), names)
    return decoded.filter(col("record").isNotNull())


def field_report(records: DataFrame) -> DataFrame:
    """Every top-level field of the payloads, its type, and the records in which it is not null.

    Integers mixed with other numbers are ``double``; any other mixture is ``string``.
    """
    # Without their strings most payloads are alike, so few are left to be parsed.
    outlines = records.groupBy(blank_strings(col("payload")).alias("payload")).count()
    kinds = (
        _with_object(outlines, _TEXT_MAP)
        .withColumn("field_name", explode(array_distinct(map_keys("record"))))
        .withColumn("kind", _kind(col("record")[col("field_name")]))
    )
    seen = sort_array(collect_set("kind"))
    field_type = (
        when(F.size(seen) == 1, get(seen, 0))
        .when(seen == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    filled = F.sum(when(col("kind").isNull(), 0).otherwise(col("count")))
    return kinds.groupBy("field_name").agg(
        field_type.alias("field_type"), filled.alias("filled_records")
    )


def schema_of(report: DataFrame, names: Sequence[str]) -> StructType:
    """The struct with which ``from_json`` reads those ``names`` that a :func:`field_report` has.

    The members of nested lists and objects are read as text.
    """
    fields = sorted(report.filter(col("field_name").isin(*names)).collect())
    return StructType(
        [StructField(row.field_name, _READ_AS[row.field_type]) for row in fields]
    )


def typed_readings(records: DataFrame) -> DataFrame:
    """The records that have a measure or status under a reading's names, as typed columns."""
    fields = with_record(records, READING_FIELDS).select(
        "seq_no", "arrived_at", "record.*"
    )
    is_reading = coalesce(
        "signal_strength", "gps_precision", "network_status"
    ).isNotNull()
    return fields.filter(is_reading).select(
        "seq_no",
        parse_instant(col("timestamp")).alias("measured_at"),
        col("arrived_at").alias("received_at"),
        "operator",
        *(
            parse_measure(col(name)).alias(name)
            for name in ("signal_strength", "gps_precision")
        ),
        "network_status",
        "postal_code",
    )


def hourly_throughput(records: DataFrame) -> DataFrame:
    """Per hour of arrival: volume, the busiest second and batch, and the batches left empty."""
    size = octet_length("payload").cast("bigint") + octet_length("partition_key")
    seconds = records.groupBy(slot_start(col("arrived_at"), 1).alias("second")).agg(
        count("*").alias("records"), F.sum(size).alias("bytes")
    )
    batches = seconds.groupBy(
        slot_start(col("second"), BATCH_SECONDS).alias("batch")
    ).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max("records").alias("peak_records"),
        F.max("bytes").alias("peak_bytes"),
    )
    return batches.groupBy(slot_start(col("batch"), HOUR).alias("hour_start")).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("peak_records").alias("peak_second_records"),
        F.max("peak_bytes").alias("peak_second_bytes"),
        F.max("records").alias("peak_batch_records"),
        (HOUR // BATCH_SECONDS - count("*")).alias("empty_batches"),
    )


def batch_mean_bias(records: DataFrame) -> DataFrame:
    """Each operator's true mean signal beside the mean of its batch means, which charts show."""
    fields = with_record(records, [*AREA_KEYS, "signal"]).select(
        "arrived_at", "record.*"
    )
    cells = (
        fields.withColumn("signal", parse_measure(col("signal")))
        .groupBy(*AREA_KEYS, slot_start(col("arrived_at"), BATCH_SECONDS))
        .agg(count("signal").alias("records"), F.sum("signal").alias("total"))
        .filter(col("records") > 0)
    )
    return cells.groupBy("operator").agg(
        F.sum("records").alias("record_count"),
        count("*").alias("cell_count"),
        (F.sum("total") / F.sum("records")).alias("true_mean"),
        avg(col("total") / col("records")).alias("mean_of_means"),
    )


def _with_object(records: DataFrame, shape: StructType | MapType) -> DataFrame:
    # Coming from a generator, the parse is not copied into the filters that follow.
    payload = col("payload")
    parsed = records.withColumn("record", explode(array(parse_payload(payload, shape))))
    return parsed.withColumn("record", parsed_object(col("record"), payload, shape))


def _kind(text: Column) -> Column:
    """The type of a JSON value from its text, given that strings were emptied; null for null."""
    return (
        when(text == "", "string")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "struct")
        .when(text.isin("true", "false"), "boolean")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.isNotNull(), "double")
    )
