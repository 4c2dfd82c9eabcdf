"""Path and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join(
        [base.rstrip("/"), *(part.strip("/") for part in parts if part.strip("/"))]
    )


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which otherwise treat it as a glob pattern."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _open(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, _open(spark, path)[1]):
        raise OSError(f"could not create {path}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a staging directory named ``<unique id>-<label>`` and delete it on success.

    On failure the directory is kept so that the next run can recover the staged data.
    """
    staging_dir = join(parent, f"{uuid.uuid4().hex}-{label}")
    fs, hadoop_path = _open(spark, staging_dir)
    if "/" in label or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {staging_dir}")
    yield staging_dir
    fs.delete(hadoop_path, True)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
