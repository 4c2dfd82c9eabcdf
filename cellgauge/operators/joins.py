"""Null-safe joins to lookup tables with one row per key, for any table size or key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cellgauge.functions.columns import all_of, column, columns, row_bytes
from cellgauge.workspace import materialize, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000

_ROW_OVERHEAD_BYTES = 64
_SALTED_KEYS = 10_000
_STREAM_SALTS = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class LookupTable:
    """A materialized table with one row per key, whose estimated size sets the join strategy.

    Small tables are broadcast. Larger ones use a shuffle join, with hot keys salted across as
    many tasks as they need.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        total_bytes = F.sum(row_bytes(table.schema) + _ROW_OVERHEAD_BYTES)
        self.size_bytes = self.table.agg(total_bytes).first()[0] or 0

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is inner, left, left_semi or left_anti."""
        if self.size_bytes <= BROADCAST_BYTES:
            return null_safe_join(df, broadcast(self.table), self.keys, how)

        num_salts = coalesce("_salts", lit(1))
        row_salt = pmod(xxhash64(*columns(df.columns)), num_salts)
        df, table = self._with_salts(df)
        df = df.withColumn("_salt", row_salt).drop("_salts")
        table = table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("_salts")
        return null_safe_join(df, table, [*self.keys, "_salt"], how).drop("_salt")

    def _with_salts(self, df: DataFrame) -> list[DataFrame]:
        """Add each key's salt count to both sides of the join as ``_salts``; null means one."""
        if df.isStreaming:
            return [
                side.withColumn("_salts", lit(_STREAM_SALTS))
                for side in (df, self.table)
            ]
        max_salts = 4 * get_shuffle_partitions(df.sparkSession)
        num_salts = least(ceil(count("*") / ROWS_PER_SALT), lit(max_salts))
        # Any key outside the 10,000 most frequent holds under 1/10,000 of the rows.
        hot_keys = materialize(
            df.groupBy(*columns(self.keys))
            .agg(num_salts.alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(_SALTED_KEYS)
        )
        return [
            null_safe_join(side, broadcast(hot_keys), self.keys, "left")
            for side in (df, self.table)
        ]
