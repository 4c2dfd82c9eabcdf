"""Publish log rows to the stream as keyed JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    to_json,
    transform,
    when,
)

from cellgauge.functions.columns import column
from cellgauge.functions.csv import split_raw_fields, unquote
from cellgauge.functions.json import encode_fields
from cellgauge.schema import LOG_FIELDS
from cellgauge.sources.csv_logs import place_in_header, read_lines, extract_record_lines
from cellgauge.sources.record_stream import append_records

# Partition key used when a record's key column is null.
NULL_KEY = "None"


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    stream_path: str,
    key_column: str | None = None,
    shards: int = 1,
) -> None:
    """Publish every record in the files at ``csv_path``, or raise ``PublishError``.

    Each payload contains every column in its source file's header, with values as JSON strings.
    """
    field_values = transform("places", lambda index: unquote(get("written", index)))
    lineage_columns = ["file_id", "row_number"]
    append_records(
        add_partition_keys(read_lines(spark, csv_path), key_column),
        to_json(map_from_arrays("names", field_values)),
        stream_path,
        shards,
        keep=lineage_columns,
        # When keyed by row number, each file has one record per key, so no ordering is needed.
        order_by=lineage_columns if key_column else [],
    )


def add_partition_keys(lines_df: DataFrame, key_column: str | None = None) -> DataFrame:
    """Return CSV records with a per-file ``row_number`` and a ``partition_key``.

    The key is the value of ``key_column``, or the row number if the file lacks that column.
    ``written`` holds the raw fields, ``names`` the header names and ``places`` their indexes.
    """
    header_names = array_distinct("header")
    per_file_columns = {
        "names": header_names,
        "places": transform(header_names, place_in_header),
        "key_place": place_in_header(lit(key_column).cast("string")),
    }
    key_field = _to_partition_key(unquote(get("written", "key_place")))
    key = when(
        col("key_place").isNull(), _to_partition_key(col("row_number"))
    ).otherwise(key_field)
    return (
        extract_record_lines(lines_df, per_file_columns, numbered=True)
        .withColumn("written", split_raw_fields(col("line_text")))
        .withColumn("partition_key", key)
    )


def publish_rows(
    df: DataFrame,
    stream_path: str,
    key_column: str,
    shards: int,
    order_by: str = "log_id",
    fields: Sequence[str] = LOG_FIELDS,
) -> None:
    """Publish each row's ``fields`` keyed by ``key_column``, or raise ``PublishError``.

    Records within a key are ordered by the unique column ``order_by``, which is stored with them.
    """
    keyed_df = df.withColumn("partition_key", _to_partition_key(column(key_column)))
    append_records(
        keyed_df, encode_fields(fields), stream_path, shards, [order_by], [order_by]
    )


def _to_partition_key(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_KEY))
