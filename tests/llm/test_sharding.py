from collections import Counter

import pytest
import xxhash

from cellgauge.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_maglev_table,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    table,
)


def test_maglev_table_is_balanced_and_stable_on_shard_removal():
    before = build_maglev_table(range(50))
    after = build_maglev_table([n for n in range(50) if n != 17])
    assert set(Counter(before).values()) == {TABLE_SIZE // 50, TABLE_SIZE // 50 + 1}
    assert (
        sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [([0], 100), ([], 7), (range(8), 7), ([0], 2**31 - 1)]
)
def test_maglev_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_rows_are_sharded_by_hash_slot_and_round_trip_through_parquet(spark, tmp_path):
    rows = [(n, text, "x", 1) for n, text in enumerate(EDGE_CASE_TEXTS + ["same"] * 50)]
    rows += [(None, "no id", "x", 1)] * 2
    schema = "doc_id bigint, text string, shard string, slot int"
    sharded_df = assign_shards(table(spark, rows, schema), 5, table_size=101)
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "hashpartitioning" not in get_physical_plan(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))

    shard_by_slot = build_maglev_table(range(5), 101)
    expected = Counter()
    for key, text, _, slot in rows:
        key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
        expected[
            key, text, slot, shard_by_slot[((key_hash + 2**63) % 2**64 - 2**63) % 101]
        ] += 1
    assert (
        Counter(map(tuple, spark.read.parquet(str(tmp_path / "shards")).collect()))
        == expected
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 3, table_size=7).collect() == []
