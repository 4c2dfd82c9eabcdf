"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns little
more than that shard's share of the rows.
"""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from cellgauge.functions.columns import column
from cellgauge.sources.tables import write_partitions

# Must stay constant when shards are added or removed. Suitable for up to a few hundred shards.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def build_maglev_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. It depends only on the arguments, never on the data.

    Each shard's preference list is defined by an offset and a stride, both hashed from its ID.
    Because ``size`` is prime, the list covers every slot. Shards claim their most preferred free
    slot in round-robin order.
    """
    if not (
        2 <= size <= MAX_TABLE_SIZE
        and all(size % d for d in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(f"the table's size must be a prime below {MAX_TABLE_SIZE}")
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= size:
        raise ValueError(f"there must be between 1 and {size} shards")

    next_slot, strides = {}, {}
    for shard in shards:
        digest = hashlib.sha256(str(shard).encode()).digest()
        next_slot[shard] = int.from_bytes(digest[:8]) % size
        strides[shard] = int.from_bytes(digest[8:16]) % (size - 1) + 1
    table: list[int | None] = [None] * size
    for i in range(size):
        shard = shards[i % len(shards)]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + strides[shard]) % size
        table[next_slot[shard]] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column using a broadcast lookup table, without a shuffle.

    ``shards`` is a shard count or a list of shard IDs. Only ``key`` is hashed, so a dominant source
    or text does not cause skew. Rows with equal keys, including null, go to the same shard. An
    existing ``shard`` column is overwritten; other columns are preserved.
    """
    slot_to_shard = build_maglev_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    # A string literal takes one JVM call; a list would take one call per slot.
    shard_array = split(lit(" ".join(map(str, slot_to_shard))), " ").cast("array<int>")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_array).alias("slot", "shard")
    )
    slot = pmod(xxhash64(column(key).cast("string")), lit(table_size)).cast("int")
    passthrough = [column(name) for name in df.drop("shard").columns]
    with_slot = df.select(struct(*passthrough).alias("row"), slot.alias("slot"))
    return with_slot.join(broadcast(lookup), "slot").select("row.*", "shard")


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new path, partitioned as ``shard=N``.

    Large shards are written by multiple tasks and span multiple files.
    """
    write_partitions(df, path, ["shard"], "errorifexists")
