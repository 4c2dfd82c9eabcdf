"""Streaming jobs that decode, archive and deduplicate records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    current_timestamp,
    inline,
    input_file_name,
    length,
    regexp_extract,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.time import padded_ingest_partition_columns
from cellgauge.operators.records import decode, typed_readings
from cellgauge.schema import INGEST_COLUMNS, LOG_FIELDS, RECORD_SCHEMA
from cellgauge.sources.hourly_lake import (
    HOUR_PARTITION_PATTERN,
    append_hourly_idempotent,
)
from cellgauge.sources.merge_table import MergeTable, upsert_by_key
from cellgauge.sources.tables import read_table
from cellgauge.streaming.runner import Run

_DECODED_SCHEMA = ", ".join(
    [
        "seq_no bigint",
        *(f"{name} string" for name in LOG_FIELDS),
        "corrupt_payload string",
    ]
)


def start_decoding(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Decode payloads into log fields and write them to the ``outcome=decoded`` partition.

    Payloads that are not JSON objects go unchanged to ``outcome=quarantined``, in the same commit.
    """
    outcome = when(col("corrupt_payload").isNull(), "decoded").otherwise("quarantined")
    writer = (
        decode(records)
        .withColumn("outcome", outcome)
        .writeStream.partitionBy("outcome")
    )
    return run.start(
        records.sparkSession, writer.format("parquet").option("path", output)
    )


def read_decoded(spark: SparkSession, output: str) -> DataFrame:
    """Read the decoded and quarantined records as one DataFrame."""
    return read_table(spark, output, _DECODED_SCHEMA)


def start_archive(records: DataFrame, archive: str, run: Run) -> StreamingQuery:
    """Archive raw records, partitioned by arrival hour, beyond the stream's retention period."""
    hourly_df = records.withColumns(padded_ingest_partition_columns(col("arrived_at")))
    writer = hourly_df.writeStream.partitionBy(*INGEST_COLUMNS).format("parquet")
    return run.start(
        records.sparkSession, writer.options(path=archive, compression="snappy")
    )


def start_reading_archive(records: DataFrame, archive: str, run: Run) -> StreamingQuery:
    """Archive the records that parse as typed readings, partitioned by arrival hour."""

    def append_readings(readings: DataFrame, batch_name: str) -> None:
        append_hourly_idempotent(readings, "received_at", archive, batch_name)

    return run.for_each_batch(records, append_readings, typed_readings)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived records, adding each source file's partition path as ``folder``."""
    partition_path = regexp_extract(
        input_file_name(), f"({HOUR_PARTITION_PATTERN})[^/]*$", 1
    )
    return read_table(spark, archive, RECORD_SCHEMA).withColumn(
        "folder", partition_path
    )


def start_dropping_resends(records: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Deduplicate records by key and payload with no time limit, keeping the earliest arrival.

    The state stores a digest and the earliest arrival per duplicate group, not the payload, and
    duplicates are combined map-side before the shuffle. If an earlier arrival is delivered out of
    order, it replaces the stored duplicate. The table is partitioned by first ``delivery``.
    """
    # Co-locate records and state updates by seq_no. The aggregation reuses this shuffle instead of
    # rereading the source.
    records = records.repartition("seq_no")
    dedup_key = concat_ws(":", length("partition_key"), "partition_key", "payload")
    first_arrivals_df = (
        records.withColumn("delivered_at", current_timestamp())
        .groupBy(unhex(sha2(dedup_key, 256)).alias("digest"))
        .agg(
            F.min(struct("arrived_at", "seq_no"))["seq_no"].alias("seq_no"),
            unix_micros(F.min("delivered_at")).alias("delivery"),
        )
    )

    def select_first_arrivals(batch_df: DataFrame) -> DataFrame:
        is_record = col("digest").isNull()
        state_update = when(~is_record, struct("digest", "delivery"))
        state_updates = collect_list(state_update).over(Window.partitionBy("seq_no"))
        tagged_df = batch_df.filter(col("seq_no").isNotNull()).withColumn(
            "verdicts", state_updates
        )
        return tagged_df.filter(is_record).select(*records.columns, inline("verdicts"))

    # Each micro-batch task receives its records together with their state updates.
    combined_df = first_arrivals_df.repartition("seq_no").unionByName(
        records, allowMissingColumns=True
    )
    schema = f"{RECORD_SCHEMA}, digest binary, delivery bigint"
    table = MergeTable(records.sparkSession, output, schema, "delivery")

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(batch_name, batch_df, upsert_by_key(["digest"]), verbatim=True)

    return run.for_each_batch(combined_df, upsert_batch, select_first_arrivals)


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated records written by :func:`start_dropping_resends`."""
    return read_table(spark, output, RECORD_SCHEMA)
