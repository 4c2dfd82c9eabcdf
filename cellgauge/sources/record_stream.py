"""The record stream: a directory of Parquet files that producers append to and jobs consume.

A record has ``seq_no``, ``partition_key``, ``arrived_at`` and ``payload``. The streaming jobs accept
any streaming DataFrame with those columns, so a message bus can replace the directory.
"""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from cellgauge.functions.columns import columns
from cellgauge.operators.joins import LookupTable
from cellgauge.schema import RECORD_SCHEMA
from cellgauge.sources import files
from cellgauge.sources.tables import read_table, to_struct_type, write_table
from cellgauge.workspace import get_shuffle_partitions

# ``monotonically_increasing_id`` gives each write task its own block of 2^33 IDs.
_BLOCK_BITS = 33


class PublishError(RuntimeError):
    """Records could not be appended to the stream."""


def read_records(spark: SparkSession, stream_path: str) -> DataFrame:
    """Read the current records of a stream or archive as a batch DataFrame."""
    if not files.exists(spark, stream_path):
        raise FileNotFoundError(f"there is no stream at {stream_path}")
    return read_table(spark, stream_path, RECORD_SCHEMA)


def append_records(
    df: DataFrame,
    payload: Column,
    stream_path: str,
    num_shards: int,
    keep: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    """Append rows to the stream in a single commit, sharded by ``partition_key``.

    Records with the same key share a ``shard`` partition. With ``order_by``, which must have no
    ties, each key's records are contiguous and ``seq_no`` increases in that order. The output is
    then range-partitioned, so a hot key spans several files and tasks. The ``keep`` columns are
    stored with each record. Only one producer may write to a stream at a time.
    """
    if num_shards < 1:
        raise ValueError("a stream needs at least one shard")
    df = df.withColumn("shard", pmod(xxhash64("partition_key"), lit(num_shards)))
    if order_by:
        sort_columns = columns(["shard", "partition_key", *order_by])
        df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    try:
        published_df = read_table(df.sparkSession, stream_path, "seq_no bigint")
        next_block_id = published_df.agg(F.max(_block_id()) + 1).first()[0]
        records_df = df.select(
            (
                monotonically_increasing_id() + ((next_block_id or 0) << _BLOCK_BITS)
            ).alias("seq_no"),
            "partition_key",
            current_timestamp().alias("arrived_at"),
            payload.alias("payload"),
            *columns(keep),
            "shard",
        )
        write_table(records_df, stream_path, ["shard"], "append")
    except (PySparkException, Py4JJavaError) as error:
        raise PublishError(f"publishing to {stream_path} failed: {error}") from error


def with_key_position(records_df: DataFrame) -> DataFrame:
    """Add each record's 1-based ``key_position``, for a stream that was appended to in order.

    A key's sequence numbers are consecutive within a block, so positions can be derived from
    per-block counts without shuffling the records, regardless of key skew.
    """
    records_df = records_df.withColumn("_block", _block_id())
    cumulative_window = Window.partitionBy("partition_key").orderBy("_block")
    offset = F.max("seq_no") - F.sum(count("*")).over(cumulative_window)
    offsets_df = records_df.groupBy("partition_key", "_block").agg(
        offset.alias("_origin")
    )
    return (
        LookupTable(offsets_df, ["partition_key", "_block"])
        .attach(records_df)
        .withColumn("key_position", col("seq_no") - col("_origin"))
        .drop("_block", "_origin")
    )


def replay_records(
    records_df: DataFrame, stream_path: str, num_partitions: int | None = None
) -> None:
    """Replay archived records to a stream unchanged, writing one file per arrival-time range."""
    num_partitions = num_partitions or get_shuffle_partitions(records_df.sparkSession)
    partitioned_df = records_df.repartitionByRange(
        num_partitions, "arrived_at", "seq_no"
    )
    write_table(
        partitioned_df.select(*to_struct_type(RECORD_SCHEMA).names),
        stream_path,
        mode="append",
    )


def _block_id() -> Column:
    return shiftright("seq_no", _BLOCK_BITS)
