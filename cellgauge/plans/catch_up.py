"""Helpers for running a streaming job to completion over a stored table, in its own directory."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellgauge.sources import files
from cellgauge.sources.tables import table_path
from cellgauge.streaming.runner import Run
from cellgauge.workspace import new_scratch_path, get_shuffle_partitions

# Each state partition adds fixed overhead per micro-batch, so small tables use fewer partitions.
_BYTES_PER_TASK = 2 * 1024 * 1024


@dataclass(frozen=True)
class CatchUpContext:
    """Source path, stream runner and scratch directory for a catch-up run."""

    source: str
    run: Run
    folder: str

    @property
    def output(self) -> str:
        """The job's output path."""
        return files.join(self.folder, "output")


def prepare_catch_up(
    spark: SparkSession, data_dir: str, table_name: str, job_name: str
) -> CatchUpContext:
    """Prepare a catch-up run that streams a table from ``data_dir``."""
    source_path = table_path(data_dir, table_name)
    scratch_dir = new_scratch_path(spark, job_name)
    runner = Run(
        job_name, scratch_dir, state_partitions=estimate_task_count(spark, source_path)
    )
    return CatchUpContext(source_path, runner, scratch_dir)


def estimate_task_count(spark: SparkSession, path: str) -> int:
    """Estimate a task count from the table's size, capped at the shuffle partition count."""
    num_tasks = math.ceil(files.size(spark, path) / _BYTES_PER_TASK)
    return max(1, min(num_tasks, get_shuffle_partitions(spark)))
