"""Gap-based sessionization of time intervals into episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cellgauge.functions.time import seconds_between


def with_episode(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key ``episode`` number to intervals running from ``first_at`` to ``last_at``.

    An interval that begins more than ``gap_seconds`` after all earlier ones have ended starts a new
    episode. Pass one interval per time bucket, not per reading: each key is processed in one task.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = seconds_between(max_previous_end, col("first_at")) > gap_seconds
    return (
        intervals.withColumn("_opens", is_new_episode)
        .withColumn("episode", count_if("_opens").over(window))
        .drop("_opens")
    )
