"""Staging of intermediate tables in the cluster's shared scratch directory."""

from pyspark.sql import DataFrame

from cellgauge.workspace import default_settings, new_scratch_path

# Most staged columns are hashes or full texts, where Parquet would build a dictionary only to
# discard it.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# By default, Spark sends an entire input split of text to Python at once, via off-heap buffers.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    with default_settings(df.sparkSession, _SMALL_BATCH_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
