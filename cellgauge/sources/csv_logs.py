"""CSV log reader that parses each file using its own header.

Spark's CSV reader applies one header to all files by position, which silently misaligns exports
whose columns differ. Here the files are read as lines, in parallel splits, and each line is
joined to the header of its file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    monotonically_increasing_id,
    reverse,
    size,
    transform,
    trim,
    when,
)

from cellgauge.functions.columns import column
from cellgauge.functions.csv import split_raw_fields, get_raw_field_variants, unquote
from cellgauge.operators.joins import LookupTable
from cellgauge.operators.ordering import with_row_number
from cellgauge.schema import LOG_FIELDS, NULL_MARKER
from cellgauge.workspace import with_stable_partitions

_IDS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the non-blank ``line_text`` of each ``file_id``, with ``line_id`` giving the line order.

    A location ending in ``.parquet`` is an archive that already has these three columns. Any other
    is a CSV file, directory or glob pattern, which is read in place. CSV lines also get a ``split``
    column identifying their file split, within which line IDs are consecutive.
    """
    if location.rstrip("/").endswith(".parquet"):
        lines_df = spark.read.parquet(location).select(
            "file_id", "line_id", "line_text"
        )
        return lines_df.filter(trim("line_text") != "")
    non_blank_df = spark.read.text(location).filter(trim("value") != "")
    lines_df = non_blank_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        (monotonically_increasing_id() % _IDS_PER_TASK).alias("line_id"),
        col("value").alias("line_text"),
    )
    line_id = col("split").cast("decimal(19,0)") * _IDS_PER_TASK + col("line_id")
    return with_stable_partitions(lines_df).withColumn("line_id", line_id)


def extract_record_lines(
    lines_df: DataFrame, header_exprs: Mapping[str, Column], numbered: bool = False
) -> DataFrame:
    """Return the non-header lines, with columns computed once per file from its ``header``.

    If ``numbered``, add a 1-based ``row_number`` within each file. For lines read from CSV files
    this only needs the line count of each split; lines from an archive must be sorted.
    """
    has_splits = "split" in lines_df.columns
    join_keys = ["file_id", "split"] if has_splits else ["file_id"]
    file_window = Window.partitionBy("file_id").orderBy(join_keys[-1])
    row_offset = F.sum(count("*")).over(file_window) - count("*")
    offsets_df = lines_df.groupBy(*join_keys).agg(
        F.min("line_id").alias("_first"), row_offset.alias("_before")
    )
    offset_lookup = LookupTable(offsets_df, join_keys)

    is_header = (col("_before") == 0) & (col("line_id") == col("_first"))
    headers_df = (
        offset_lookup.attach(lines_df)
        .filter(is_header)
        .withColumn("header", transform(split_raw_fields(col("line_text")), unquote))
        .withColumnRenamed("line_id", "header_id")
        .select(
            "file_id",
            "header_id",
            *(expr.alias(name) for name, expr in header_exprs.items())
        )
    )
    if numbered and has_splits:
        row_number = col("_before") + (col("line_id") - col("_first")).cast("bigint")
        lines_df = (
            offset_lookup.attach(lines_df)
            .withColumn("row_number", row_number)
            .drop("_first", "_before")
        )
    elif numbered:
        lines_df = with_row_number(lines_df, ["file_id"], "line_id", "row_number")
        lines_df = lines_df.withColumn("row_number", col("row_number") - 1)
    joined_df = LookupTable(headers_df, ["file_id"]).attach(lines_df)
    return joined_df.filter(col("line_id") != col("header_id")).drop("header_id")


def place_in_header(name: str | Column) -> Column:
    """Return the 0-based index of the last occurrence of a name in ``header``, or null if absent."""
    reverse_position = array_position(reverse("header"), name).cast("int")
    return when(reverse_position > 0, size("header") - reverse_position)


def parse_logs(
    lines_df: DataFrame,
    field_names: Sequence[str] = LOG_FIELDS,
    null_marker: str | None = NULL_MARKER,
) -> DataFrame:
    """Parse lines into one row per record: ``file_id``, ``line_id`` and the named string fields.

    A field is null if it is absent, empty and unquoted, or equal to ``null_marker``.
    """
    null_values = (
        [""] if null_marker is None else ["", *get_raw_field_variants(null_marker)]
    )
    # Each field's column holds its header index, then its raw value, and finally its parsed value.
    fields = {name: column(name) for name in field_names}
    return (
        extract_record_lines(
            lines_df, {name: place_in_header(name) for name in field_names}
        )
        .withColumn("_written", split_raw_fields(col("line_text")))
        .withColumns({name: get("_written", index) for name, index in fields.items()})
        .withColumns(
            {
                name: when(~raw.isin(null_values), unquote(raw))
                for name, raw in fields.items()
            }
        )
        .select("file_id", "line_id", *fields.values())
    )


def read_logs(
    spark: SparkSession,
    location: str,
    field_names: Sequence[str] = LOG_FIELDS,
    null_marker: str | None = NULL_MARKER,
) -> DataFrame:
    """Read the CSV logs at a location into one DataFrame of string fields."""
    return parse_logs(read_lines(spark, location), field_names, null_marker)
