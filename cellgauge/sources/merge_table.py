"""Exactly-once upserts into a plain partitioned Parquet table.

A merge rewrites only the affected partitions. Their new contents are staged before the
partitions are overwritten, so a job that crashes in between can complete the write on restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.operators.joins import null_safe_join
from cellgauge.sources import files
from cellgauge.sources.tables import (
    read_partitions,
    read_table,
    to_struct_type,
    write_partitions,
    write_table,
)
from cellgauge.workspace import cached

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_key(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy that replaces rows with matching keys and inserts the rest."""
    return lambda existing_df, changes_df: null_safe_join(
        existing_df, changes_df, keys, "left_anti"
    ).unionByName(changes_df)


def aggregate_by_key(keys: Sequence[str], agg_exprs: Sequence[Column]) -> MergeStrategy:
    """Return a merge strategy that aggregates existing and incoming rows into one row per key."""
    return (
        lambda existing_df, changes_df: existing_df.unionByName(changes_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


@dataclass(frozen=True)
class StagedWriter:
    """Stages each named write in ``folder`` before passing it to the idempotent ``write`` callback."""

    spark: SparkSession
    folder: str
    schema: str
    write: Callable[[DataFrame], None]

    def is_done(self, name: str) -> bool:
        """Return whether the named write has been committed."""
        return files.exists(self.spark, files.join(self.folder, "_done", name))

    def done(self) -> list[str]:
        """Return the names of all committed writes."""
        names = files.children(self.spark, files.join(self.folder, "_done"))
        return [name for name in names if not name.startswith(".")]

    def run(self, name: str, df: DataFrame, save: bool = True) -> None:
        """Stage the rows, write them and create a commit marker for ``name``.

        With ``save=False``, staging is skipped: a failed write cannot be recovered, and the caller
        must retry it.
        """
        df = df.to(to_struct_type(self.schema))
        if not save:
            self._finish(name, df)
            return
        with files.staging_folder(
            self.spark, files.join(self.folder, "_staged"), name
        ) as staging_dir:
            write_table(df, staging_dir, mode="append")
            files.touch(self.spark, files.join(staging_dir, "_READY"))
            self._finish(name, read_table(self.spark, staging_dir, self.schema))

    def recover(self) -> None:
        """Commit any fully staged writes that a failed run left uncommitted."""
        for entry in files.children(self.spark, files.join(self.folder, "_staged")):
            name = entry.partition("-")[2]
            staging_dir = files.join(self.folder, "_staged", entry)
            if files.exists(
                self.spark, files.join(staging_dir, "_READY")
            ) and not self.is_done(name):
                self._finish(name, read_table(self.spark, staging_dir, self.schema))

    def _finish(self, name: str, df: DataFrame) -> None:
        self.write(df)
        files.touch(self.spark, files.join(self.folder, "_done", name))


class MergeTable:
    """A single-writer table at ``path``, partitioned by one of the columns of ``schema``.

    The partition column must hold non-null dates or integers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.writes = StagedWriter(
            spark, path, schema, lambda df: write_partitions(df, path, [partition_by])
        )

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first merge."""
        return read_table(self.spark, self.path, self.schema)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        strategy: MergeStrategy,
        verbatim: bool = False,
    ) -> bool:
        """Merge ``changes_df`` unless ``name`` is already committed; return whether the merge ran.

        ``strategy`` takes the affected partitions' rows and the changes, and returns those
        partitions' new rows. It cannot empty a partition: one with no output rows stays unchanged.

        Set ``verbatim`` only if ``strategy`` stores the changes unmodified, like
        :func:`upsert_by_key`, and failed merges are retried. Changes that only add partitions then
        skip staging, since a retry overwrites any partial output.
        """
        self.writes.recover()
        if self.writes.is_done(name):
            return False
        with cached(changes_df):
            existing_df = self.partitions_of(changes_df)
            if verbatim and existing_df.isEmpty():
                self.writes.run(name, changes_df, save=False)
            else:
                self.writes.run(name, strategy(existing_df, changes_df))
        return True

    def partitions_of(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing partitions affected by ``changes_df``, without listing any others."""
        if not files.exists(self.spark, self.path):
            return self.read()
        # Safe to collect: one value per partition, no more than Spark itself tracks during a write.
        partition_values = (
            changes_df.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        )
        partition_dirs = [
            f"{self.partition_by}={value}" for (value,) in partition_values
        ]
        return read_partitions(self.spark, self.path, partition_dirs, self.schema)
