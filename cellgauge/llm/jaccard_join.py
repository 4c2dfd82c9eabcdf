"""A Jaccard self-join of word n-grams with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate documents with the same shingle set into one text with a copy count.
2. Bucket the texts by MinHash band. Large buckets are split into blocks, and each pair of blocks
   forms a tile of bounded size.
3. Within a tile, compare the MinHash values of each pair incrementally. A pair is pruned once the
   posterior probability that it reaches the threshold falls below the tolerance.
4. Join the remaining candidates to their shingles, once per tile, and compute exact similarities.

Each tile outputs only per-text link counts and a spanning forest, so a cluster of near-duplicates
is never materialized as a table of all its pairs.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from cellgauge.llm import batches as arrays
from cellgauge.llm import minhash
from cellgauge.llm.batches import Batches
from cellgauge.llm.components import find_connected_components
from cellgauge.llm.staging import staged
from cellgauge.operators.joins import LookupTable

# Approximate maximum number of texts and shingles per block. Neither affects the results.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000

_PAIRS_AT_ONCE = 200_000
_SIGNED = "doc_id bigint, digest binary, size bigint, signature binary"
_CANDIDATES = "tile bigint, digest binary, doc_id bigint, copies bigint, place int, partners binary"
_VERIFIED = "digest binary, node bigint, root bigint, links bigint"


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``. ``n_links`` counts the linked documents, including exact duplicates, and
    ``class_id`` is the lowest id in the connected component. Every link is verified on the full
    texts. The false negative rate is a few times ``tolerance`` for pairs exactly at the threshold,
    and much lower above it.

    Case and punctuation are ignored. A text shorter than one shingle matches only texts with the
    same words, and a text with no words matches only identical text. Null is treated as empty.
    Rows with a null id are dropped. Rows that share an id count as one document, which gets the
    minimum class id and maximum link count of its texts. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    pruning = minhash.Pruning.at(threshold, tolerance)
    docs = documents.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )
    signatures = staged(
        docs.mapInArrow(partial(_compute_signatures, shingle_words), _SIGNED),
        "signatures",
    )
    sketch_aggs = [first(name).alias(name) for name in ("size", "signature")]
    unique_texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count_distinct("doc_id").alias("copies"),
        *sketch_aggs,
    )
    unique_texts = staged(unique_texts, "different-texts")

    tiles = _assign_tiles(unique_texts, pruning.band_size).repartition("tile")
    tiles = tiles.sortWithinPartitions("tile", "side", "doc_id", "digest")
    candidates = staged(
        tiles.mapInArrow(partial(_prune_candidates, pruning), _CANDIDATES), "candidates"
    )

    candidate_docs = LookupTable(
        candidates.select("doc_id").distinct(), ["doc_id"]
    ).attach(docs, "left_semi")
    shingle_sets = candidate_docs.mapInArrow(
        partial(_compute_shingles, shingle_words), "digest binary, shingles binary"
    )
    with_shingles = candidates.join(
        shingle_sets.dropDuplicates(["digest"]), "digest"
    ).repartition("tile")
    with_shingles = with_shingles.sortWithinPartitions("tile", "doc_id", "digest")
    verified = staged(
        with_shingles.mapInArrow(partial(_verify_candidates, threshold), _VERIFIED),
        "links",
    )

    roots = find_connected_components(
        verified.select("node", "root")
    ).withColumnRenamed("node", "doc_id")
    link_counts = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = unique_texts.join(roots, "doc_id", "left").join(
        link_counts, "digest", "left"
    )
    classes = classes.select(
        "digest",
        coalesce("root", "doc_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    # Stage the classes so Spark can split skewed join partitions when a text has many duplicates.
    members = signatures.select("doc_id", "digest").join(
        staged(classes, "classes"), "digest"
    )
    return members.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the lowest id in each class found by :func:`jaccard_join`.

    Columns are unchanged. Rows with a null id are kept, as are all rows with a retained id.
    """
    duplicates = jaccard_join(documents, **options).filter(
        col("doc_id") != col("class_id")
    )
    docs = documents.select("doc_id", struct("*").alias("row"))
    return (
        LookupTable(duplicates.select("doc_id"), ["doc_id"])
        .attach(docs, "left_anti")
        .select("row.*")
    )


def _assign_tiles(texts: DataFrame, band_size: int) -> DataFrame:
    """Return one row per text and tile, dropping singleton buckets before joining signatures."""
    band_bytes = band_size * minhash.HASH_BYTES
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    bands = explode(sequence(lit(0), lit(minhash.NUM_HASHES // band_size - 1)))
    banded = texts.withColumn("band", bands).withColumn(
        "bucket", xxhash64("band", band_values)
    )
    load_factor = greatest(count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)
    num_blocks = when(count("*") > 1, least(ceil(load_factor), count("*")))
    buckets = (
        banded.groupBy("bucket")
        .agg(num_blocks.alias("blocks"))
        .filter(isnotnull("blocks"))
    )

    members = LookupTable(buckets, ["bucket"]).attach(
        banded.select("bucket", "band", "digest")
    )
    block = pmod(xxhash64("digest"), col("blocks"))
    other_block = col("other")
    return (
        members.join(texts, "digest")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
            *["band", "digest", "doc_id", "copies", "signature"],
        )
    )


def _compute_digests(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
    )


def _compute_signatures(shingle_words: int, batches: Batches) -> Batches:
    for batch in arrays.slice_text_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"], shingle_words)
        offsets = np.arange(len(shingle_sets) + 1) * minhash.NUM_HASHES
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": _compute_digests(shingle_sets),
                "size": [len(shingles) for shingles in shingle_sets],
                "signature": arrays.to_binary(
                    minhash.signatures(shingle_sets), offsets
                ),
            }
        )


def _compute_shingles(shingle_words: int, batches: Batches) -> Batches:
    for batch in arrays.slice_text_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"], shingle_words)
        offsets = arrays.sizes_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        serialized = arrays.to_binary(np.concatenate(shingle_sets), offsets)
        yield pa.record_batch(
            {"digest": _compute_digests(shingle_sets), "shingles": serialized}
        )


def _prune_candidates(pruning: minhash.Pruning, batches: Batches) -> Batches:
    """Yield the texts in unpruned pairs, each with the tile positions of its later candidates."""
    for batch, offsets in arrays.rebatch_by_group(batches, "tile"):
        for start, stop in arrays.split_by_size(
            np.diff(offsets) ** 2 // 2, _PAIRS_AT_ONCE
        ):
            tiles = batch.slice(offsets[start], offsets[stop] - offsets[start])
            yield _prune_tiles(pruning, tiles, np.diff(offsets[start : stop + 1]))


def _prune_tiles(
    pruning: minhash.Pruning, tiles: pa.RecordBatch, sizes: np.ndarray
) -> pa.RecordBatch:
    row_indices = np.arange(tiles.num_rows)
    sides = tiles["side"].to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    # Within one block (side 0), pair each row with all later rows; otherwise pair side -1 with 1.
    right_sizes = np.repeat(
        arrays.segment_sums(sides > 0, sizes).astype(np.int64), sizes
    )
    counts = np.select(
        [sides == 0, sides < 0], [ends - row_indices - 1, right_sizes], 0
    )
    signatures = arrays.from_binary(tiles["signature"], np.uint16)[0].reshape(
        -1, minhash.NUM_HASHES
    )
    left = arrays.parent_indices(counts)
    right = arrays.concat_ranges(ends - counts, counts)
    left, right = pruning.survivors(signatures, tiles["band"].to_numpy(), left, right)

    positions = arrays.concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
    partner_offsets = arrays.sizes_to_offsets(
        np.bincount(left, minlength=len(row_indices))
    )
    return (
        tiles.select(["tile", "digest", "doc_id", "copies"])
        .append_column("place", pa.array(positions))
        .append_column("partners", arrays.to_binary(positions[right], partner_offsets))
        .take(arrays.distinct(np.concatenate([left, right])))
    )


def _verify_candidates(threshold: float, batches: Batches) -> Batches:
    """Verify pairs exactly and yield each text's link count and lowest connected id per tile."""
    for batch, tile_offsets in arrays.rebatch_by_group(batches, "tile"):
        shingles, offsets = arrays.from_binary(batch["shingles"], np.uint64)
        shingle_sets = np.split(shingles, offsets[1:-1])
        partners, offsets = arrays.from_binary(batch["partners"], np.int32)
        ids, copies, positions = (
            batch[name].to_numpy() for name in ("doc_id", "copies", "place")
        )
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for start, stop in pairwise(tile_offsets):
            position_to_row = np.zeros(positions[start:stop].max() + 1, np.int64)
            position_to_row[positions[start:stop]] = np.arange(stop - start)
            left = arrays.parent_indices(np.diff(offsets[start : stop + 1]))
            right = position_to_row[partners[offsets[start] : offsets[stop]]]
            is_similar = (
                minhash.jaccard(shingle_sets[start:stop], left, right) >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            roots[start:stop] = ids[
                start + minhash.label_connected_components(stop - start, left, right)
            ]
        columns = {
            "digest": batch["digest"],
            "node": ids,
            "root": roots,
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
