"""Executor-side helpers for listing, inspecting, decoding and writing individual files.

Spark's built-in reader reports neither skipped files nor per-file metadata, and omits empty
files from its listings. These functions run inside ``mapInArrow`` to provide that information.
"""

import json
import posixpath
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
_COLUMN_INFO_TYPE = pa.struct(
    {"column_name": pa.string(), "data_type": pa.string(), "type_json": pa.string()}
)
_INSPECTION_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "row_count": pa.int64(),
        "columns": pa.list_(_COLUMN_INFO_TYPE),
    }
)
INVENTORY_SCHEMA = pa.unify_schemas([LISTING_SCHEMA, _INSPECTION_SCHEMA])

_MAX_LISTING_SPLIT_DEPTH = 3
_TARGET_LISTING_SPLITS = 20
_ROWS_PER_BATCH = 50_000
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}
_RecordBatchIterator = Iterator[pa.RecordBatch]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def split_listing(root: str, prefix: str) -> list[tuple[str, bool]]:
    """Divide a prefix listing into ``(key, recursive)`` splits by its top directory levels."""
    filesystem, base_path = resolve_filesystem(root)
    parts, level_keys = [], [prefix]
    for _ in range(_MAX_LISTING_SPLIT_DEPTH):
        if len(level_keys) >= _TARGET_LISTING_SPLITS:
            break
        parts += [(key, False) for key in level_keys]
        entries = (
            info
            for key in level_keys
            for info in _entries(filesystem, base_path, key, False)
        )
        level_keys = [
            posixpath.relpath(info.path, base_path)
            for info in entries
            if not info.is_file
        ]
    return parts + [(key, True) for key in level_keys]


def list_files(parts: _RecordBatchIterator, root: str) -> _RecordBatchIterator:
    """List the files in each listing split."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in parts:
        for part in batch.to_pylist():
            rows = [
                {
                    "object_key": posixpath.relpath(info.path, base_path),
                    "modified_at": info.mtime,
                    "size_bytes": info.size,
                }
                for info in _entries(
                    filesystem, base_path, part["key"], part["recursive"]
                )
                if info.is_file
            ]
            yield pa.RecordBatch.from_pylist(rows, LISTING_SCHEMA)


def inspect_files(
    listing: _RecordBatchIterator, root: str | None
) -> _RecordBatchIterator:
    """Add each file's row count and columns, or an ``error`` if it is unreadable.

    Every page is decoded, since a file with a valid footer can still be corrupt.
    Files are read from ``root`` if given, otherwise from the ``file_bytes`` column. A file that
    cannot be opened fails the task, so that a storage outage is not mistaken for corruption.
    """
    filesystem, base_path = resolve_filesystem(root) if root else (None, None)
    for batch in listing:
        if filesystem is None:
            results = [
                _inspect_parquet(pa.BufferReader(content.as_buffer()))
                for content in batch["file_bytes"]
            ]
        else:
            paths = [
                posixpath.join(base_path, key)
                for key in batch["object_key"].to_pylist()
            ]
            results = [_inspect_path(filesystem, path) for path in paths]
        result_batch = pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)
        listing_batch = batch.select(LISTING_SCHEMA.names).cast(LISTING_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            listing_batch.columns + result_batch.columns, schema=INVENTORY_SCHEMA
        )


def decode_files(
    objects: _RecordBatchIterator, schema: pa.Schema
) -> _RecordBatchIterator:
    """Decode each readable Parquet file in ``file_bytes``, filling missing columns with nulls."""
    tables, buffered_rows = [], 0
    for batch in objects:
        for key, content in zip(batch["object_key"], batch["file_bytes"]):
            try:
                table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
                    use_threads=False
                )
            except (pa.ArrowInvalid, OSError):
                continue
            tables.append(_conform_to_schema(table, key, schema))
            buffered_rows += table.num_rows
            if buffered_rows >= _ROWS_PER_BATCH:
                yield from pa.concat_tables(tables).combine_chunks().to_batches(
                    _ROWS_PER_BATCH
                )
                tables, buffered_rows = [], 0
    if tables:
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


def write_files(objects: _RecordBatchIterator, root: str) -> _RecordBatchIterator:
    """Write each ``file_bytes`` to its key under ``root`` and yield per-batch ``written`` counts."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in objects:
        for key, content in zip(batch["object_key"].to_pylist(), batch["file_bytes"]):
            if key.startswith("/") or ".." in key.split("/"):
                raise ValueError(f"the key {key!r} leads out of {root}")
            path = posixpath.join(base_path, key)
            filesystem.create_dir(posixpath.dirname(path))
            if not key.endswith("/"):
                with filesystem.open_output_stream(
                    path, compression=None
                ) as output_stream:
                    output_stream.write(content.as_buffer())
        yield pa.record_batch({"written": pa.array([batch.num_rows], pa.int64())})


def get_file_per_partition(table_uri: str) -> dict[str, str]:
    """Map each partition directory name in a table to the path of its single Parquet file."""
    filesystem, base_path = resolve_filesystem(table_uri)
    paths = [
        info.path for info in _entries(filesystem, base_path, "", True) if info.is_file
    ]
    paths = [path for path in paths if path.endswith(".parquet")]
    path_by_partition = {
        posixpath.basename(posixpath.dirname(path)): path for path in paths
    }
    if len(path_by_partition) < len(paths):
        raise ValueError(
            f"a partition of {table_uri} has several files; unset maxRecordsPerFile"
        )
    return path_by_partition


def _entries(
    filesystem: fs.FileSystem, base_path: str, key: str, recursive: bool
) -> list[fs.FileInfo]:
    """List entries at or under a key, skipping hidden directories used to stage uncommitted writes."""
    key_info = filesystem.get_file_info(posixpath.join(base_path, key).rstrip("/"))
    if key_info.type != fs.FileType.Directory:
        return [key_info] if key_info.is_file else []
    entries = filesystem.get_file_info(fs.FileSelector(key_info.path, True, recursive))
    folders = [
        posixpath.dirname(info.path) if info.is_file else info.path for info in entries
    ]
    hidden_matches = [
        re.search(r"/[._]", folder[len(key_info.path) :]) for folder in folders
    ]
    return [info for info, is_hidden in zip(entries, hidden_matches) if not is_hidden]


def _inspect_path(filesystem: fs.FileSystem, path: str) -> dict:
    if posixpath.basename(path).startswith(("_", ".")):
        return {"error": "Spark reads no file whose name starts with '_' or '.'"}
    return _inspect_parquet(filesystem.open_input_file(path))


def _inspect_parquet(source: pa.NativeFile) -> dict:
    try:
        with source:
            parquet_file = pq.ParquetFile(source)
            for _ in parquet_file.iter_batches(use_threads=False):
                pass
    except (pa.ArrowInvalid, OSError) as error:
        return {"error": str(error)}
    columns = [
        {
            "column_name": name,
            "data_type": data_type.simpleString(),
            "type_json": data_type.json(),
        }
        for name, data_type in _spark_types(parquet_file)
    ]
    return {"row_count": parquet_file.metadata.num_rows, "columns": columns}


def _spark_types(parquet_file: pq.ParquetFile) -> Iterator[tuple[str, DataType]]:
    schema = parquet_file.schema_arrow
    if spark_schema_json := (schema.metadata or {}).get(_SPARK_SCHEMA_KEY):
        for field in StructType.fromJson(json.loads(spark_schema_json)).toNullable():
            yield field.name, field.dataType
        return
    for field in schema:
        if pa.types.is_unsigned_integer(field.type):
            yield field.name, _UNSIGNED_TO_SPARK_TYPE[field.type.bit_width]
        else:
            yield field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True)


def _conform_to_schema(table: pa.Table, key: pa.Scalar, schema: pa.Schema) -> pa.Table:
    columns = dict(
        zip(table.column_names, table.columns),
        object_key=pa.repeat(key, table.num_rows),
    )
    arrays = [
        columns.get(field.name, pa.nulls(table.num_rows)).cast(field.type)
        for field in schema
    ]
    return pa.Table.from_arrays(arrays, schema=schema)
