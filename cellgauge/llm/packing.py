"""Sequence packing for training data using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins for the whole corpus are planned from a length
histogram with at most ``capacity`` rows. Each piece is then assigned to a bin by its rank among
pieces of the same length. This does not require shuffling text or tokens.
"""

import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cellgauge.llm.batches import (
    Batches,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from cellgauge.llm.staging import staged
from cellgauge.llm.tokens import CachingEncoder
from cellgauge.operators.joins import LookupTable
from cellgauge.workspace import get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The encoder scans its word cache once per slice, so use larger slices to amortize the cost.
_SLICE_BYTES = 5 << 19
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize ``text`` and pack the pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``eos_token_id``. It is split only if it
    exceeds ``capacity``, in which case every piece after the first is full length. Returns one row
    per piece with ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (checksum of the IDs as little-endian 32-bit integers), ``ids`` (if ``keep_ids``),
    ``sequence_id`` and ``offset`` (position in the sequence, with no gaps between pieces).
    The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the directory given by TOKENIZER_DIR.

    Null or empty text is encoded as just ``eos_token_id``. Every row is packed, including
    duplicates and rows with a null ID. Pieces of equal length are assigned in a deterministic
    order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_text_batches(batches, size=_SLICE_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            pieces = _tokenize_into_pieces(batch, encoder, capacity, eos_token_id)
            yield pieces if keep_ids else pieces.drop_columns("ids")

    fields = StructType.fromDDL(
        f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA
    )
    docs = documents.select("doc_id", "text")
    pieces = docs.mapInArrow(
        tokenize_batches, StructType([docs.schema["doc_id"], *fields])
    )
    return _assign_sequences(staged(pieces, "pieces"), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``input_ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("input_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and how many consecutive bins use it.

    Each pattern is the fullest one containing the longest remaining piece (Fleszar and Hindi,
    2002). Without that constraint, short pieces run out early and long ones are packed alone.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = solve_subset_sum(remaining, capacity - max_length)
        remaining[max_length] += 1
        pattern[max_length] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, num_bins
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the lengths with the largest sum up to ``capacity``, preferring those listed first.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces seen so far sums to ``s``. Pieces of
    equal length are added in groups of 1, 2, 4, etc. (binary splitting), which can form any count.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _tokenize_into_pieces(
    batch: pa.RecordBatch, encoder: CachingEncoder, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    num_pieces = -(-doc_lengths // capacity)
    rows = parent_indices(num_pieces)
    piece_indices = concat_ranges(np.zeros_like(num_pieces), num_pieces)
    piece_ends = doc_lengths[rows] - (num_pieces[rows] - 1 - piece_indices) * capacity
    piece_lengths = np.minimum(piece_ends, capacity)
    piece_offsets = sizes_to_offsets(piece_lengths)
    checksums = [
        zlib.crc32(piece) for piece in np.split(token_ids, piece_offsets[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": pa.ListArray.from_arrays(piece_offsets.astype(np.int32), token_ids),
        }
    )


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    spark = pieces.sparkSession
    # Salt the ranking window to avoid skew, since most pieces may have the same length.
    salt = pmod(
        xxhash64("doc_id", "piece", "ids_crc32"), lit(get_shuffle_partitions(spark))
    )
    salted = pieces.withColumn("lane", salt)
    count = F.count("*")
    rank_offset = (
        F.sum(count).over(Window.partitionBy("length").orderBy("lane")) - count
    )
    salt_offsets = LookupTable(
        salted.groupBy("length", "lane").agg(
            count.alias("size"), rank_offset.alias("before")
        ),
        ["length", "lane"],
    )
    window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "piece", "ids_crc32", "start"
    )
    ranked = salt_offsets.attach(
        salted.withColumn("place", row_number().over(window) - 1)
    )

    histogram = dict(salt_offsets.table.groupBy("length").agg(F.sum("size")).collect())
    # A pattern repeats until one of its lengths runs low, so plan size grows only with capacity.
    slots = broadcast(spark.createDataFrame(_plan_slots(histogram, capacity)))
    rank = col("before") + col("place")
    rank_in_slot = rank - col("first_rank")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, per_sequence
    )
    offset = col("first_offset") + rank_in_slot % per_sequence * col("length")
    return (
        ranked.join(slots, "length")
        .filter((rank_in_slot >= 0) & (rank < col("end_rank")))
        .select(
            *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map a range of piece ranks to sequences and offsets for each length and packing pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_bins
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, count, offset)
            )
            offset += count * length
        sequence_id += num_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
