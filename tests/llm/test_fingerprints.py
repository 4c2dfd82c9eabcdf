import random

import xxhash
from pyspark.sql.functions import col

from cellgauge.llm.fingerprints import NUM_HASHES, WIDTH, compare_versions, difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    get_physical_plan,
    table,
)

VERSION_PAIR_SCHEMA = "old string, new string, difference int"


def hash_paragraphs(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        (xxhash.xxh64_intdigest(p.encode(), 42) + 2**63) % 2**64 - 2**63
        for p in paragraphs
    }


def test_peeling_recovers_the_differing_paragraphs(spark):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\nb\na", "b\n\n a")
    ] * 2
    for size, num_edits in [
        (1, 1),
        (8, 0),
        (8, 3),
        (40, 15),
        (40, 30),
        (5000, 2),
        (3000, 2000),
    ]:
        lines = [f"paragraph {i}" for i in range(size)]
        pairs.append(
            ("\n".join(lines), "\n".join(apply_random_edits(rng, lines, num_edits)))
        )
    compared_df = compare_versions(
        table(spark, pairs, VERSION_PAIR_SCHEMA), "old", "new"
    )
    fingerprint_diff = difference(col("old_fingerprint"), col("new_fingerprint"))
    rows = compared_df.withColumn("alone", fingerprint_diff).collect()

    assert len(rows) == len(pairs)
    for row in rows:
        old, new = hash_paragraphs(row.old), hash_paragraphs(row.new)
        assert row.difference.removed == sorted(old - new)
        assert row.difference.added == sorted(new - old)
        assert row.difference.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.old_fingerprint) < 2200
        assert row.alone == (
            row.difference if row.difference.cells == NUM_HASHES * WIDTH else None
        )
    assert rows[-2].difference.cells == NUM_HASHES * WIDTH < rows[-1].difference.cells


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert (
        compare_versions(table(spark, [], VERSION_PAIR_SCHEMA), "old", "new").collect()
        == []
    )
    versions = spark.range(3).select(col("id").cast("string").alias("a.b"))
    plan = get_physical_plan(compare_versions(versions, "a.b", "a.b"))
    assert "Python" not in plan and "Exchange" not in plan
