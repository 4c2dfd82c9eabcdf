"""Deduplication of readings from an at-least-once stream that may redeliver at any time.

Seen IDs are kept in a table rather than in Spark's state store. Duplicates share ``received_at``,
so each micro-batch reads only the part of that table covering its own ``received_at`` range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.time import utc_date
from cellgauge.sources import files
from cellgauge.sources.tables import read_partitions, write_partitions
from cellgauge.streaming.runner import Run
from cellgauge.workspace import cached

_DEDUP_STATE_SCHEMA = "reading_id bigint, received bigint, day date, batch string"


def for_each_deduplicated_batch(
    readings: DataFrame,
    fields: Sequence[str],
    handler: Callable[[DataFrame, str], object],
    run: Run,
) -> StreamingQuery:
    """Pass each reading's ``fields`` to ``handler``, only in the first micro-batch that contains it.

    A retried micro-batch gets the same readings and the same batch name.
    """
    state_path = files.join(run.folder, "seen")
    received_micros = unix_micros("received_at")
    received_date = utc_date(col("received_at"))

    def drop_seen_readings(batch_df: DataFrame, batch_name: str) -> DataFrame:
        spark = batch_df.sparkSession
        if not files.exists(spark, state_path):
            return batch_df
        days, min_micros, max_micros = batch_df.agg(
            collect_set(received_date), F.min(received_micros), F.max(received_micros)
        ).first()
        seen_df = read_partitions(
            spark, state_path, [f"day={day}" for day in days], _DEDUP_STATE_SCHEMA
        )
        seen_df = seen_df.filter(
            (col("batch") != batch_name)
            & col("received").between(min_micros, max_micros)
        )
        return batch_df.join(seen_df, "reading_id", "left_anti")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(drop_seen_readings(batch_df, batch_name)) as deduplicated_df:
            handler(deduplicated_df, batch_name)
            ids_df = deduplicated_df.select(
                "reading_id",
                received_micros.alias("received"),
                received_date.alias("day"),
            )
            write_partitions(
                ids_df.withColumn("batch", lit(batch_name)),
                state_path,
                ["day", "batch"],
            )

    projected_df = readings.select(
        *dict.fromkeys(["reading_id", "received_at", *fields])
    )
    return run.for_each_batch(
        projected_df, process_batch, lambda batch_df: batch_df.distinct()
    )
