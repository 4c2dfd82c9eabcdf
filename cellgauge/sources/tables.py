"""Reading and writing plain Parquet tables."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cellgauge.functions.columns import columns
from cellgauge.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named telemetry table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named telemetry table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).filter(lit(False)).select(*null_columns)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the given columns of a Parquet table; return an empty DataFrame if it does not exist."""
    schema = to_struct_type(schema)
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*columns(schema.names))


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_dirs: Sequence[str],
    schema: str,
    **options: str | bool,
) -> DataFrame:
    """Read the given partition directories without listing any others, skipping missing ones."""
    partition_paths = [
        files.join(path, partition_dir) for partition_dir in partition_dirs
    ]
    existing_paths = [
        partition_path
        for partition_path in partition_paths
        if files.exists(spark, partition_path)
    ]
    if not existing_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .options(basePath=path, **options)
        .parquet(*existing_paths)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Snappy Parquet without repartitioning.

    ``mode`` is ``errorifexists``, ``append`` or ``replace``. The last is an idempotent dynamic
    partition overwrite, which replaces only the partitions present in ``df``.
    """
    if mode not in ("errorifexists", "append", "replace"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "replace" and not partition_by:
        raise ValueError("only partitions can be replaced")
    writer = df.write.partitionBy(*partition_by).option("compression", "snappy")
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        # With a shared attempt ID, a commit would also publish leftover files from a crashed write.
        attempt_id = uuid.uuid4().int % 2**31
        writer = writer.mode(mode).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
    writer.parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "replace"
) -> None:
    """Rebalance and write a partitioned table: one file per small partition, several per large one."""
    write_table(df.hint("rebalance", *partition_by), path, partition_by, mode)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Publish ``df`` as a full table snapshot, replacing the previous one.

    The old snapshot stays readable until the new one is complete.
    """
    write_table(
        df.withColumn("snapshot", lit("current")), path, ["snapshot"], "replace"
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_reload_all(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Call :func:`write_and_reload` on each table, writing it to ``<output_dir>/<name>``."""
    return {
        name: write_and_reload(df, files.join(output_dir, name))
        for name, df in tables.items()
    }
