"""Readers for a lake that may contain corrupt files and inconsistent schemas.

A :class:`Bucket` is either a filesystem directory or a table with one row per file, the format
used to archive many small files. Both are listed, inspected and read on executors.
"""

import hashlib
import json
import logging
import math
import uuid
from abc import ABC, abstractmethod
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    inline,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cellgauge.functions.columns import columns
from cellgauge.operators.joins import LookupTable
from cellgauge.schema import INGEST_COLUMNS, STORED_COLUMNS
from cellgauge.sources import arrow_files, files
from cellgauge.sources.hourly_lake import HOUR_PARTITION_PATTERN, to_logical_names
from cellgauge.sources.tables import (
    create_empty_df,
    read_table,
    write_snapshot,
    write_table,
)
from cellgauge.workspace import materialize, new_scratch_path, get_shared_dir

MAX_COLUMNS = 10_000

_FOLDERS_PER_TASK = 8
_FILES_PER_TASK = 500

log = logging.getLogger(__name__)


class SchemaConflictError(ValueError):
    """Raised when a column has conflicting data types across files."""


class Bucket(ABC):
    """A store of files addressed by key. A prefix is a file or directory (trailing slash optional)."""

    @abstractmethod
    def listing(self, prefix: str) -> DataFrame:
        """Return ``object_key``, ``modified_at`` and ``size_bytes`` for each ``.parquet`` file."""

    @abstractmethod
    def inventory(self, prefix: str) -> DataFrame:
        """Materialize the listing with each file's ``row_count`` and ``columns``, or its ``error``."""

    @abstractmethod
    def scan(self, prefix: str, schema: StructType, key_filter: Column) -> DataFrame:
        """Read ``object_key`` and the ``schema`` columns from files that match ``key_filter``."""


class FolderBucket(Bucket):
    """A bucket backed by a directory and scanned with Spark's Parquet reader.

    Inspection results are cached in the shared directory by key, size and modification time. All
    readers of the bucket use that cache, so each file is inspected only once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualified(spark, root)

    def listing(self, prefix: str) -> DataFrame:
        keys, recursive = zip(*arrow_files.split_listing(self.root, prefix.strip("/")))
        splits_df = self.spark.createDataFrame(
            pa.table({"key": keys, "recursive": recursive})
        )
        coalesced_df = splits_df.coalesce(math.ceil(len(keys) / _FOLDERS_PER_TASK))
        list_files = partial(arrow_files.list_files, root=self.root)
        listing_df = coalesced_df.mapInArrow(
            list_files, from_arrow_schema(arrow_files.LISTING_SCHEMA)
        )
        return listing_df.where(_is_parquet())

    def inventory(self, prefix: str) -> DataFrame:
        root_hash = hashlib.sha256(self.root.encode()).hexdigest()
        cache_path = files.join(
            get_shared_dir(self.spark), "cellgauge", f"inventory-{root_hash}"
        )
        schema = from_arrow_schema(arrow_files.INVENTORY_SCHEMA)
        join_keys = arrow_files.LISTING_SCHEMA.names

        cached_df = read_table(self.spark, cache_path, schema).dropDuplicates(join_keys)
        listing_df = materialize(
            self.listing(prefix).join(cached_df, join_keys, "left")
        )
        is_new = isnull("error") & isnull("row_count")
        if not (new_count := listing_df.where(is_new).count()):
            return listing_df
        # Repartition by file count: Spark cannot infer the cost of opening files from the listing's size.
        new_files_df = listing_df.where(is_new).repartition(
            new_count // _FILES_PER_TASK + 1, _key()
        )
        inspected_df = new_files_df.mapInArrow(
            partial(arrow_files.inspect_files, root=self.root), schema
        )
        partition_path = files.join(cache_path, f"inspection=_{uuid.uuid4().hex}")
        write_table(inspected_df, partition_path)
        return listing_df.where(~is_new).unionByName(
            read_table(self.spark, partition_path, schema)
        )

    def scan(self, prefix: str, schema: StructType, key_filter: Column) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="*.parquet",
                ignoreCorruptFiles=True,
            )
            .parquet(files.escape_glob(files.join(self.root, prefix)))
        )
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        key = substr(path, lit(len(self.root.rstrip("/")) + 2))
        return df.select(key.alias("object_key"), "*").where(key_filter)


class FileBucket(FolderBucket):
    """A single Parquet file or Spark-written ``.parquet`` directory. Prefixes are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        parent_dir, _, self.name = files.qualified(spark, path).rpartition("/")
        super().__init__(spark, parent_dir)

    def listing(self, prefix: str) -> DataFrame:
        return super().listing(self.name)

    def scan(self, prefix: str, schema: StructType, key_filter: Column) -> DataFrame:
        return super().scan(self.name, schema, key_filter)


class TableBucket(Bucket):
    """A table of ``object_key``, ``modified_at`` and ``file_bytes``, decoded with Arrow."""

    def __init__(self, objects_df: DataFrame):
        self.objects = objects_df

    def listing(self, prefix: str) -> DataFrame:
        return self._under(prefix).select(*arrow_files.LISTING_SCHEMA.names)

    def inventory(self, prefix: str) -> DataFrame:
        inspect = partial(arrow_files.inspect_files, root=None)
        schema = from_arrow_schema(arrow_files.INVENTORY_SCHEMA)
        return materialize(self._under(prefix).mapInArrow(inspect, schema))

    def scan(self, prefix: str, schema: StructType, key_filter: Column) -> DataFrame:
        output_schema = _with_object_key_field(schema)
        decode = partial(
            arrow_files.decode_files, schema=to_arrow_schema(output_schema)
        )
        filtered_df = self._under(prefix).where(key_filter)
        return filtered_df.select("object_key", "file_bytes").mapInArrow(
            decode, output_schema
        )

    def restore(self, root: str) -> int:
        """Write every object as a file under ``root`` and return the number written."""
        target_uri = files.qualified(self.objects.sparkSession, root)
        write = partial(arrow_files.write_files, root=target_uri)
        counts_df = self.objects.mapInArrow(write, "written bigint")
        return counts_df.agg(F.sum("written")).first()[0] or 0

    def _under(self, prefix: str) -> DataFrame:
        prefix = prefix.strip("/")
        filtered_df = self.objects.where(_is_parquet())
        if prefix:
            filtered_df = filtered_df.where(
                _key().startswith(f"{prefix}/") | (_key() == prefix)
            )
        return filtered_df.withColumn(
            "size_bytes", octet_length("file_bytes").cast("bigint")
        )


def open_bucket(spark: SparkSession, location: str) -> Bucket:
    """Open a directory or, for a ``.parquet`` location, a table of files or a single lake file."""
    if not location.rstrip("/").endswith(".parquet"):
        return FolderBucket(spark, location)
    df = spark.read.parquet(location)
    return (
        TableBucket(df) if "file_bytes" in df.columns else FileBucket(spark, location)
    )


def get_partition_root(prefix: str) -> str:
    """Return the prefix without any year, month, day or hour partition directories."""
    return prefix.partition(f"{INGEST_COLUMNS[0]}=")[0].strip("/")


def list_files(bucket: Bucket, prefix: str = "") -> DataFrame:
    """List the key, folder and size of each ``.parquet`` file under a prefix, even if corrupt."""
    return bucket.listing(prefix).select(
        _key(), folder_from_key().alias("folder"), "size_bytes"
    )


def folder_from_key() -> Column:
    """Return ``object_key`` up to and including its last slash."""
    return left(_key(), length(_key()) - length(substring_index(_key(), "/", -1)))


def ingest_columns_from_key() -> dict[str, Column]:
    """Parse the ``name=number`` partition values in ``object_key``; missing values are null."""

    def parse_partition_value(name: str) -> Column:
        suffix = substring_index(concat(lit("/"), _key()), f"/{name}=", -1)
        return substring_index(suffix, "/", 1).try_cast("int")

    return {name: parse_partition_value(name) for name in INGEST_COLUMNS}


class LakeFileInventory:
    """Parquet files under a prefix, inspected once and split into ``readable`` and ``unreadable``.

    With ``hours_only``, files outside hourly partitions are excluded. The merged schema is built
    on the driver, so a lake with more than ``max_columns`` columns is rejected.
    """

    def __init__(
        self,
        bucket: Bucket,
        prefix: str = "",
        hours_only: bool = False,
        max_columns: int = MAX_COLUMNS,
    ):
        self.bucket = bucket
        self.prefix = prefix
        self.max_columns = max_columns
        self.wanted = lit(True)
        if hours_only:
            relative_key = substr(_key(), lit(len(get_partition_root(prefix)) + 1))
            self.wanted = relative_key.rlike(rf"\A/?{HOUR_PARTITION_PATTERN}[^/]+\z")
        inventory_df = bucket.inventory(prefix).where(self.wanted)
        has_error = col("error").isNotNull()
        self.readable = inventory_df.where(~has_error).drop("error")
        self.unreadable = inventory_df.where(has_error).select(
            "object_key", "size_bytes", "error"
        )
        self.skipped = self.unreadable.count()

    def report(self, path: str) -> None:
        """List any unreadable files at ``path`` and log a warning; always refresh an existing report."""
        if self.skipped or files.exists(self.unreadable.sparkSession, path):
            write_snapshot(self.unreadable, path)
        if self.skipped:
            log.warning(
                "skipping %d unreadable files, all listed in %s", self.skipped, path
            )

    def column_report(self) -> DataFrame:
        """Return file counts, row count and modification time range per stored column and type."""
        total_files = self.readable.agg(count("*")).scalar()
        return (
            self.readable.select("row_count", "modified_at", inline("columns"))
            .groupBy("column_name", "data_type")
            .agg(
                count("*").alias("files_with"),
                (total_files - count("*")).alias("files_without"),
                F.sum("row_count").alias("lake_rows"),
                F.min("modified_at").alias("first_modified"),
                F.max("modified_at").alias("last_modified"),
            )
        )

    def schema(self) -> StructType:
        """Merge the schemas of all readable files by column name.

        Raises :class:`SchemaConflictError`, with an example file for each type, if types conflict.
        """
        variants = (
            self.readable.select("object_key", posexplode("columns"))
            .groupBy("col.column_name", "col.data_type")
            .agg(
                avg("pos").alias("place"),
                F.min("col.type_json").alias("type_json"),
                F.min("object_key").alias("example"),
            )
            .orderBy("place", "column_name", "data_type")
            .take(self.max_columns + 1)
        )
        if len(variants) > self.max_columns:
            raise ValueError(
                f"the lake's files have more than max_columns={self.max_columns}"
            )
        merged_columns = {}
        # A void column contains only nulls, so it is compatible with every type.
        for variant in (variant for variant in variants if variant.data_type != "void"):
            existing = merged_columns.setdefault(variant.column_name, variant)
            if existing is not variant:
                raise SchemaConflictError(
                    f"column {variant.column_name!r} is {existing.data_type} in {existing.example} "
                    f"but {variant.data_type} in {variant.example}"
                )
        fields = [
            {"name": name, "type": json.loads(row.type_json)}
            for name, row in merged_columns.items()
        ]
        return StructType.fromJson({"fields": fields})

    def rows(self) -> DataFrame:
        """Return all rows of the readable files with their ``object_key``; missing columns are null."""
        schema = self.schema()
        if not schema.fields:
            return create_empty_df(
                self.readable.sparkSession, _with_object_key_field(schema)
            )
        df = self.bucket.scan(self.prefix, schema, self.wanted)
        if self.skipped and isinstance(self.bucket, FolderBucket):
            # Spark returns the rows it read before hitting corruption in a file, so drop them here.
            unreadable_keys = LookupTable(
                self.unreadable.select("object_key"), ["object_key"]
            )
            return unreadable_keys.attach(df, "left_anti")
        return df


def read_lake(
    bucket: Bucket,
    prefix: str = "",
    report: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load the readable lake files under a prefix into one DataFrame.

    Each row has its file's ``object_key`` and partition columns, the known lake columns under their
    logical names, and any extra columns found in the files. Unreadable files are listed in a table
    at ``report``, by default a new path in the shared directory, and its location is logged.
    """
    inventory = LakeFileInventory(bucket, prefix, max_columns=max_columns)
    inventory.report(
        report or new_scratch_path(inventory.readable.sparkSession, "unreadable")
    )
    df = to_logical_names(inventory.rows()).withColumns(ingest_columns_from_key())
    return df.select(
        *columns(
            dict.fromkeys(["object_key", *INGEST_COLUMNS, *STORED_COLUMNS, *df.columns])
        )
    )


def _key() -> Column:
    return col("object_key")


def _is_parquet() -> Column:
    return _key().endswith(".parquet")


def _with_object_key_field(schema: StructType) -> StructType:
    return StructType([StructField("object_key", StringType()), *schema])
