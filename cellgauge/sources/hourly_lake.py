"""The lake's layout: Snappy Parquet in ``ingest_year=/ingest_month=/ingest_day=/ingest_hour=``."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from cellgauge.functions.columns import column
from cellgauge.functions.time import ingest_folder, padded_ingest_partition_columns
from cellgauge.schema import INGEST_COLUMNS, STORED_COLUMNS
from cellgauge.sources import arrow_files, files
from cellgauge.sources.tables import (
    read_table,
    to_struct_type,
    write_partitions,
    write_table,
)

HOUR_PARTITION_PATTERN = "".join(f"{name}=[0-9]+/" for name in INGEST_COLUMNS)
ROWS_PER_FILE = 2_000_000

_SUFFIX = ".snappy.parquet"


def write_hourly_partitions(
    df: DataFrame, lake_path: str, mode: str = "append"
) -> None:
    """Write rows to hourly partitions based on their ingest columns.

    With ``mode="replace"``, only the partitions present in ``df`` are overwritten.
    """
    write_partitions(
        df.withColumns(padded_ingest_partition_columns()),
        lake_path,
        INGEST_COLUMNS,
        mode,
    )


def append_hourly_idempotent(
    df: DataFrame, timestamp_col: str, lake_path: str, batch_name: str
) -> None:
    """Append a micro-batch, partitioned hourly by ``timestamp_col``; a retry writes the same files."""
    with_partition_df = df.withColumn("file", ingest_folder(col(timestamp_col)))
    # Small enough to broadcast: one row per hour that the micro-batch spans.
    file_counts_df = with_partition_df.groupBy("file").agg(
        ceil(count("*") / ROWS_PER_FILE).alias("_files")
    )
    file_number = pmod(xxhash64(*map(column, df.columns)), col("_files"))
    with_file_df = with_partition_df.join(broadcast(file_counts_df), "file")
    with_file_df = with_file_df.withColumn(
        "file", concat("file", batch_file_name(file_number, batch_name))
    )
    publish_files(with_file_df.drop("_files"), lake_path, batch_name)


def batch_file_name(file_number: Column, batch_name: str) -> Column:
    """Build the name of a micro-batch's numbered file within an hourly partition."""
    return concat(file_number.cast("string"), lit(f"-{batch_name}{_SUFFIX}"))


def publish_files(df: DataFrame, lake_path: str, batch_name: str) -> None:
    """Write one file per ``file`` value: a partition directory plus a :func:`batch_file_name`.

    A file from an earlier micro-batch is replaced atomically and then renamed after the current
    one, so that streaming readers of the lake pick it up as a new file.
    """
    spark = df.sparkSession
    lake_path = files.qualified(spark, lake_path)
    fs, root = arrow_files.resolve_filesystem(lake_path)
    with files.staging_folder(
        spark, files.join(lake_path, "_staged"), batch_name
    ) as staging_dir:
        write_table(df.repartition("file"), staging_dir, ["file"], "append")
        for partition, staged_path in arrow_files.get_file_per_partition(
            staging_dir
        ).items():
            target_path = files.join(root, unquote(partition.removeprefix("file=")))
            target_dir, _, file_name = target_path.rpartition("/")
            final_path = files.join(
                target_dir,
                f"{file_name[: file_name.index('-', 1)]}-{batch_name}{_SUFFIX}",
            )
            fs.create_dir(target_dir)
            fs.move(staged_path, target_path)
            if final_path != target_path:
                fs.move(target_path, final_path)


def read_hourly_partitions(
    spark: SparkSession, lake_path: str, schema: StructType | str
) -> DataFrame:
    """Read the given stored columns and the ingest columns from a lake written by this library."""
    return read_table(spark, lake_path, with_ingest_columns(to_struct_type(schema)))


def with_ingest_columns(schema: StructType) -> StructType:
    """Return the schema with the four ingest partition columns last, as integers."""
    data_fields = [field for field in schema if field.name not in INGEST_COLUMNS]
    return StructType(
        data_fields + [StructField(name, IntegerType()) for name in INGEST_COLUMNS]
    )


def stored_schema(logical_names: Iterable[str]) -> StructType:
    """Build a schema with the stored names and types of the given logical columns."""
    stored_columns = (STORED_COLUMNS[name] for name in logical_names)
    return to_struct_type(
        ", ".join(f"`{name}` {data_type}" for name, data_type in stored_columns)
    )


def to_stored_names(df: DataFrame) -> DataFrame:
    """Give the lake's measures the names that they have in files, such as ``avg_signal_#0``."""
    return df.withColumnsRenamed(
        {name: stored_name for name, (stored_name, _) in STORED_COLUMNS.items()}
    )


def to_logical_names(df: DataFrame) -> DataFrame:
    """Rename stored columns to their logical names, adding missing columns as nulls."""
    logical_columns = {
        name: (
            column(stored_name)
            if stored_name in df.columns
            else lit(None).cast(data_type)
        )
        for name, (stored_name, data_type) in STORED_COLUMNS.items()
    }
    columns_to_drop = [
        stored_name
        for name, (stored_name, _) in STORED_COLUMNS.items()
        if stored_name != name
    ]
    return df.withColumns(logical_columns).drop(*columns_to_drop)
