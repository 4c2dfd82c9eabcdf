"""Shared streaming utilities: file sources, triggers, checkpoints and sinks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellgauge.schema import BATCH_SECONDS, READING_SCHEMA, RECORD_SCHEMA
from cellgauge.sources import files
from cellgauge.sources.merge_table import MergeStrategy, MergeTable
from cellgauge.sources.tables import to_struct_type, write_table
from cellgauge.workspace import (
    cached,
    default_settings,
    settings,
    get_shuffle_partitions,
)

# Approximate micro-batch input size per shuffle partition when processing a backlog.
BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

Transform = Callable[[DataFrame], DataFrame]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Store state on executor disks instead of the JVM heap, and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, the default checkpoint file manager spawns a dozen processes per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Runs a streaming job with the given checkpoint and trigger settings.

    Each ``name`` has its own directory under ``checkpoints``, from which later runs resume. A
    ``live`` job triggers every ``interval_seconds`` (default: the job's own interval); otherwise
    it processes the available data and stops. ``state_partitions`` is fixed by the first run.
    """

    name: str
    checkpoints: str
    live: bool = False
    interval_seconds: int | None = None
    state_partitions: int | None = None

    @property
    def folder(self) -> str:
        """The directory for the job's checkpoint and metadata."""
        return files.join(self.checkpoints, self.name)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        interval_seconds: int = BATCH_SECONDS,
    ) -> StreamingQuery:
        """Start a configured writer with this run's checkpoint and trigger."""
        if self.live:
            writer.trigger(
                processingTime=f"{self.interval_seconds or interval_seconds} seconds"
            )
        else:
            writer.trigger(availableNow=True)
        checkpoint = files.qualified(spark, files.join(self.folder, "checkpoint"))
        defaults = _ROCKSDB_STATE_STORE_CONF | (
            _MOUNTED_CHECKPOINT_CONF if checkpoint.startswith("file:") else {}
        )
        overrides = {}
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with default_settings(spark, defaults), settings(spark, overrides):
            return writer.option("checkpointLocation", checkpoint).start()

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        transform: Transform = lambda batch_df: batch_df,
        interval_seconds: int = BATCH_SECONDS,
    ) -> StreamingQuery:
        """Call ``handler`` with each transformed micro-batch and a name stable across retries.

        The transformed batch is cached, so the input and any state are evaluated exactly once.
        Empty results are skipped.
        """
        aqe_conf = {_AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Stateful queries disable AQE, so restore the session's setting for this batch work.
            with settings(spark, aqe_conf), cached(
                transform(batch_df)
            ) as transformed_df:
                if transformed_df.count():
                    handler(transformed_df, f"{query_id}-{batch_id}")

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer, interval_seconds)

    def merge_into(
        self,
        stream: DataFrame,
        table: MergeTable,
        strategy: MergeStrategy,
        transform: Transform = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Merge each transformed micro-batch into a table, exactly once."""
        return self.for_each_batch(
            stream,
            lambda batch_df, batch_name: table.merge(batch_name, batch_df, strategy),
            transform,
        )


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a live job as soon as it has committed a batch and is waiting for its next trigger."""
    while not query.awaitTermination(0.1):
        if query.lastProgress and not query.status["isTriggerActive"]:
            query.stop()


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Stream a Parquet file or directory from its earliest data, picking up new files."""
    if not files.exists(spark, location):
        log.warning("nothing is at %s yet", location)
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    else:
        options["maxBytesPerTrigger"] = str(
            BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
        )
    # By default Spark ignores files a week older than the newest, which could skip restored files.
    options["maxFileAge"] = "36500d"
    # A glob pattern allows the location to be a single file or to not exist yet.
    parent, _, name = files.escape_glob(files.qualified(spark, location)).rpartition(
        "/"
    )
    reader = spark.readStream.schema(to_struct_type(schema)).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def follow_records(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the keyed JSON records at a location."""
    return read_parquet_stream(spark, location, RECORD_SCHEMA, files_per_batch)


def follow_readings(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the typed readings at a location."""
    return read_parquet_stream(spark, location, READING_SCHEMA, files_per_batch)


def append_batch(batch_df: DataFrame, path: str, batch_name: str) -> None:
    """Append a micro-batch idempotently as its own partition, which a retry overwrites."""
    write_table(
        batch_df.withColumn("batch", lit(batch_name)), path, ["batch"], "replace"
    )
