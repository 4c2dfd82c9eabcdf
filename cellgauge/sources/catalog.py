"""Spark catalog registration for the lake. This module never writes to the lake's directories."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellgauge.functions.columns import quote_identifier
from cellgauge.schema import AREA_KEYS, INGEST_COLUMNS, LAKE_MEASURES
from cellgauge.sources import files
from cellgauge.sources.bucket import (
    FolderBucket,
    LakeFileInventory,
    SchemaConflictError,
    folder_from_key,
)
from cellgauge.sources.hourly_lake import stored_schema, with_ingest_columns
from cellgauge.sources.tables import write_and_reload
from cellgauge.workspace import default_settings

# A file's key relative to the lake root: four partition directories plus the file name.
_FILE_KEY_SQL = "url_decode(replace(substring_index(lake._metadata.file_path, '/', -5), '+', '%2B'))"


def register_lake(
    spark: SparkSession, name: str, lake_path: str, schema: StructType | None = None
) -> None:
    """Register the lake as ``name``, or update its catalog entry with new partitions and columns.

    ``<name>_files`` is an external table partitioned by the ingest columns. Spark would read any
    file in a partition directory, including incomplete uploads, so ``name`` is a view restricted to
    ``.parquet`` files. If ``schema`` is omitted, it is inferred by inspecting new files, and the
    view excludes unreadable files, which are listed in the warehouse under ``<name>_skipped``.
    """
    inventory = None
    if schema is None:
        inventory = LakeFileInventory(FolderBucket(spark, lake_path), hours_only=True)
        schema = inventory.schema()
    table = quote_table_identifier(f"{name}_files")
    location = files.qualified(spark, lake_path)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).description != location:
            raise ValueError(f"{table} exists, and is not the lake at {location}")
        _add_columns(spark, table, schema)
    else:
        initial_schema = (
            schema if schema.fields else stored_schema(AREA_KEYS + LAKE_MEASURES)
        )
        spark.sql(
            f"CREATE TABLE {table} ({with_ingest_columns(initial_schema.toNullable()).toDDL()}) "
            f"USING parquet PARTITIONED BY ({', '.join(INGEST_COLUMNS)}) "
            "OPTIONS (ignoreCorruptFiles 'true') LOCATION :lake COMMENT :lake",
            {"lake": location},
        )
    if files.exists(spark, lake_path) and (
        inventory is None or _has_new_partitions(inventory, table)
    ):
        with default_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)

    from_clause = f"{table} AS lake"
    if inventory is not None:
        report_path = files.join(
            spark.conf.get("spark.sql.warehouse.dir"), f"{name}_skipped"
        )
        inventory.report(report_path)
        if inventory.skipped:
            from_clause += f" ANTI JOIN parquet.{quote_identifier(report_path)} AS bad ON bad.object_key = {_FILE_KEY_SQL}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table_identifier(name)} AS "
        f"SELECT * FROM {from_clause} WHERE endswith(lake._metadata.file_name, '.parquet')"
    )


@contextmanager
def temporary_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique lake name, then drop its view and table on exit. Data files are kept."""
    name = f"kpi_lake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {name}")
        spark.sql(f"DROP TABLE IF EXISTS {name}_files")


def run_sql(spark: SparkSession, query: str, output_path: str) -> DataFrame:
    """Run a SQL query, write the result to the new location ``output_path`` and return it."""
    # Cap partition discovery parallelism, or Spark starts one listing task per hourly partition.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return write_and_reload(spark.sql(query), output_path)


def _has_new_partitions(inventory: LakeFileInventory, table: str) -> bool:
    def collect_partitions(paths_df: DataFrame) -> set[tuple[int, ...]]:
        return {
            tuple(map(int, re.findall(r"=(\d+)", path)))
            for (path,) in paths_df.collect()
        }

    registered_df = inventory.readable.sparkSession.sql(f"SHOW PARTITIONS {table}")
    return not collect_partitions(
        inventory.readable.select(folder_from_key()).distinct()
    ) <= collect_partitions(registered_df)


def _add_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    table_types = dict(spark.table(table).dtypes)
    for field in schema:
        field_type = field.dataType.simpleString()
        if table_types.get(field.name, field_type) != field_type:
            raise SchemaConflictError(
                f"column {field.name!r} is {table_types[field.name]} in {table} but {field_type} in its files"
            )
    new_columns = StructType(
        [field for field in schema.toNullable() if field.name not in table_types]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")


def quote_table_identifier(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(quote_identifier(part) for part in name.split("."))
