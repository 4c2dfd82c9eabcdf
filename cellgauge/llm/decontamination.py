"""Detect benchmark items in training documents using BM25 retrieval and overlap verification.

Questions and answers are indexed separately, and each document is a query. Terms are word bigrams,
because unigrams are so common that each document would have to be scored against most items. An
entry's threshold is the minimum score a leak can produce, so retrieval never misses a match that
verification would accept. Documents are scanned in place, and only matches are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log1p,
    max_by,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from cellgauge.llm.batches import (
    Batches,
    distinct,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from cellgauge.llm.staging import staged
from cellgauge.llm.wand import BlockMaxIndex
from cellgauge.llm.words import Words, ngram_hashes
from cellgauge.operators.joins import LookupTable
from cellgauge.sources.arrow_files import resolve_filesystem
from cellgauge.sources.files import qualified
from cellgauge.workspace import new_scratch_path

# Standard BM25 parameters.
K1 = 1.2
B = 0.75
TERM_WORDS = 2
# Passages start every STRIDE terms and span 2 * STRIDE terms. Items are indexed as entries of
# at most STRIDE terms, so a leaked entry always fits within one passage.
STRIDE = 64
# An item's word counts as matched if it is in an n-gram of this size that the document contains.
MIN_MATCH_WORDS = 4
# Minimum number of matched words for a question or an answer to count as a leak on its own.
MIN_STANDALONE_WORDS = 8
# Matching this many consecutive words of an item is a leak, regardless of the overlap ratio.
VERBATIM_WORDS = 13

# Relative tolerance for floating-point error when comparing scores with thresholds.
_ROUNDING_TOLERANCE = 1e-6
# Number of tokenized text slices a task buffers while it loads each index in turn.
_MAX_BUFFERED_SLICES = 64

_MATCH_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "word_offset": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into a ``question`` and an ``answer``, keeping ``item_id``.

    The answer is the last sentence. A single-sentence text is treated entirely as the question.
    """
    prefix = regexp_extract("text", r"(?s)^(.*(?:[.?!]\s|\n))\s*+\S", 1)
    question = when(prefix != "", prefix).otherwise(col("text"))
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    *,
    min_overlap: float = 0.5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document's ``text`` leaks the item.

    An item has leaked if the context around a passage contains any of the following:

    - at least ``min_overlap`` of the words of both its ``question`` and its ``answer``;
    - at least ``min_overlap`` of either one, covering ``MIN_STANDALONE_WORDS`` words or more;
    - ``VERBATIM_WORDS`` consecutive words of the item.

    ``question_overlap``, ``answer_overlap``, ``word_offset`` and ``bm25`` come from the best
    passage, with ties going to the earliest. ``bm25`` is the passage's highest score over the
    item's entries, each normalized by the entry's self-score.

    Each index covers about ``index_bytes`` of item text, which bounds task memory. Larger
    benchmarks are sharded into several indexes, which Spark writes to the shared folder and tasks
    load during a single pass over the documents. If Arrow cannot open that folder, each index is
    broadcast for a separate pass. The result is the same either way.

    Matching ignores case and punctuation, and texts are never truncated. A null or empty question
    or answer has a null overlap and does not need to match. Items with fewer than two words and
    null texts never match. Duplicate rows count once, null IDs are treated as ordinary IDs, and
    extra columns are ignored.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    part_cols = [coalesce(name, lit("")).alias(name) for name in ("question", "answer")]
    keyed_items = items.select("item_id", *part_cols).withColumn(
        "item", xxhash64("question", "answer")
    )
    texts = keyed_items.drop("item_id").distinct()
    texts = staged(
        texts.withColumn("text", concat_ws(" ", "question", "answer")), "items"
    )
    postings = _build_weighted_postings(texts, min_overlap)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1

    doc_texts = documents.select("doc_id", "text")
    schema = StructType([doc_texts.schema["doc_id"], *from_arrow_schema(_MATCH_SCHEMA)])
    spark = documents.sparkSession
    num_shards = math.ceil(total_bytes / index_bytes)
    match_dfs = []
    shard = pmod("item", lit(num_shards))
    tables = {"postings": postings, "items": texts.drop("text")}
    if num_shards > 1 and _is_arrow_readable(
        folder := qualified(spark, new_scratch_path(spark, "indexes"))
    ):
        for name, table in tables.items():
            partitioned = table.withColumn("part", shard).repartition("part")
            partitioned.write.partitionBy("part").parquet(
                f"{folder}/{name}", compression="zstd"
            )
        search = partial(_search_stored_indexes, folder, num_shards, min_overlap)
        match_dfs.append(staged(doc_texts.mapInArrow(search, schema), "leaks"))
    else:
        for shard_id in range(num_shards):
            shard_tables = [
                table.where(shard == shard_id).toArrow() for table in tables.values()
            ]
            broadcast_index = spark.sparkContext.broadcast(shard_tables)
            search = partial(_search, broadcast_index, min_overlap)
            match_dfs.append(staged(doc_texts.mapInArrow(search, schema), "leaks"))
            broadcast_index.destroy()

    detail_cols = _MATCH_SCHEMA.names[1:]
    rank_key = struct("question_overlap", "answer_overlap", "bm25", -col("word_offset"))
    return (
        reduce(DataFrame.union, match_dfs)
        .join(keyed_items.select("item", "item_id").distinct(), "item")
        .groupBy("doc_id", "item_id")
        .agg(max_by(struct(*detail_cols), rank_key).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def contamination_report(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag and number of leaked items.

    ``bm25`` and both overlaps are the maxima over its :func:`find_leaks` matches, or 0 if none.
    """
    metrics = ["bm25", "question_overlap", "answer_overlap"]
    leaks = find_leaks(documents, items, **options).groupBy("doc_id")
    leaks = leaks.agg(
        F.count("*").alias("n_items"), *[F.max(m).alias(m) for m in metrics]
    )
    report = LookupTable(leaks, ["doc_id"]).attach(documents.select("doc_id"), "left")
    is_contaminated = isnotnull("n_items").alias("contaminated")
    return report.select("doc_id", is_contaminated, "n_items", *metrics).fillna(
        0, ["n_items", *metrics]
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_leaks`, preserving all columns."""
    contaminated_ids = (
        find_leaks(documents, items, **options).select("doc_id").distinct()
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    return (
        LookupTable(contaminated_ids, ["doc_id"])
        .attach(rows, "left_anti")
        .select("row.*")
    )


def _build_weighted_postings(texts: DataFrame, min_overlap: float) -> DataFrame:
    """Build postings weighted by each term's fraction of its entry's BM25 self-score.

    Corpus statistics cover all items. An entry's ``threshold`` is the score of a leak that
    matches only the minimum required number of its lowest-weight terms.
    """
    schema = "item bigint, entry bigint, term bigint, needed double"
    terms = texts.mapInArrow(partial(_terms, min_overlap), schema)
    entry_window = Window.partitionBy("item", "entry")
    counts = terms.groupBy(*terms.columns).agg(F.count("*").alias("uses"))
    counts = staged(
        counts.withColumn("length", F.sum("uses").over(entry_window)), "postings"
    )
    num_entries, total_length = counts.agg(
        count_distinct("item", "entry"), F.sum("uses")
    ).first()
    mean_length = total_length / num_entries if num_entries else 1.0

    doc_freq = F.count("*")
    idf_expr = log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    idf = counts.groupBy("term").agg(idf_expr.alias("idf"))
    length_norm = K1 * (1 - B + B * col("length") / mean_length)
    weight = col("idf") * col("uses") * (K1 + 1) / (col("uses") + length_norm)
    # Sum in a fixed order so that floating-point results are deterministic across task retries.
    full_window = entry_window.orderBy("term").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normalized_weight = weight / F.sum(weight).over(full_window)
    postings = counts.join(idf, "term").withColumn("weight", normalized_weight)

    unit_weight = col("weight") / col("uses")
    preceding_count = F.sum("uses").over(
        entry_window.orderBy(unit_weight, "term")
    ) - col("uses")
    required_count = ceil(col("needed") * col("length") * (1 - _ROUNDING_TOLERANCE))
    selected_count = greatest(least("uses", required_count - preceding_count), lit(0))
    threshold = F.sum(selected_count * unit_weight).over(full_window)
    return postings.select(
        "item", "entry", "term", "weight", threshold.alias("threshold")
    )


def _terms(min_overlap: float, batches: Batches) -> Batches:
    """Yield the terms of each question and answer, split evenly into as few entries as possible.

    A leak contains the fraction ``needed`` of some part's terms, and therefore of one of that
    part's entries. If both parts leak, the longer one retrieves the item, so the shorter is indexed
    only if it can leak on its own. A single-word part is indexed as a unigram.
    """
    for batch in slice_text_batches(batches):
        question = Words(batch["question"])
        answer = Words(batch["answer"])
        question_is_primary = question.counts >= answer.counts
        for part_index, (part, is_primary) in enumerate(
            [(question, question_is_primary), (answer, ~question_is_primary)]
        ):
            min_words = np.where(
                is_primary,
                np.minimum(part.counts, MIN_MATCH_WORDS),
                MIN_STANDALONE_WORDS,
            )
            min_words = np.maximum(min_words, np.ceil(min_overlap * part.counts))
            is_indexed = (min_words <= part.counts) & (
                question.counts + answer.counts >= 2
            )
            for size, size_mask in (
                (1, part.counts == 1),
                (TERM_WORDS, part.counts > 1),
            ):
                # Matched words yield the fewest terms when split into as many runs as possible.
                min_terms = min_words - np.maximum(min_words // MIN_MATCH_WORDS, 1) * (
                    size - 1
                )
                terms, counts = part.ngrams(size)
                rows = parent_indices(counts)
                positions = concat_ranges(np.zeros_like(counts), counts)
                entries = positions * -(-counts[rows] // STRIDE) // counts[rows]
                columns = {
                    "item": batch["item"].take(rows),
                    "entry": 2 * entries + part_index,
                    "term": terms.view(np.int64),
                    "needed": min_terms[rows] / counts[rows],
                }
                yield pa.record_batch(columns).filter((is_indexed & size_mask)[rows])


def _search(tables: Broadcast, min_overlap: float, batches: Batches) -> Batches:
    index = _ItemIndex(*tables.value)
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        yield from index.leaks(
            batch["doc_id"], words.hashes, words.offsets, min_overlap
        )


def _search_stored_indexes(
    folder: str, indexes: int, min_overlap: float, batches: Batches
) -> Batches:
    def tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = Words(batch["text"])
        # Copy the IDs, since a view would keep the batch's text in memory.
        return batch["doc_id"].take(np.arange(len(batch))), words.hashes, words.offsets

    filesystem, path = resolve_filesystem(folder)
    # A shard whose items can never match has no postings, and therefore no partition directory.
    existing_dirs = {
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(f"{path}/postings"))
    }
    partitions = [
        partition
        for shard_id in range(indexes)
        if (partition := f"part={shard_id}") in existing_dirs
    ]
    for buffered_slices in batched(
        map(tokenize, slice_text_batches(batches)), _MAX_BUFFERED_SLICES
    ):
        for partition in partitions:
            paths = [f"{path}/{name}/{partition}" for name in ("postings", "items")]
            index = _ItemIndex(
                *(
                    pq.read_table(table_path, filesystem=filesystem)
                    for table_path in paths
                )
            )
            for tokenized_slice in buffered_slices:
                yield from index.leaks(*tokenized_slice, min_overlap)
            del index


def _is_arrow_readable(folder: str) -> bool:
    try:
        filesystem, path = resolve_filesystem(folder)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


class _ItemIndex:
    """In-memory search index over a shard of benchmark items and their postings."""

    def __init__(self, postings: pa.Table, items: pa.Table):
        self._items = items["item"].to_numpy()
        self._parts = Words(items["question"]), Words(items["answer"])
        pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        item_words = Words(pa.array(map(" ".join, pairs), pa.large_string()))

        # Any leak of an item contains at least one of its n-grams of this size.
        self._run_sizes = np.maximum(*(part.counts for part in self._parts)).clip(
            1, MIN_MATCH_WORDS
        )
        self._runs = {}
        for size in distinct(self._run_sizes).tolist():
            hashes, counts = item_words.ngrams(size)
            self._runs[size] = pd.Index(
                distinct(hashes[self._run_sizes.repeat(counts) == size])
            )

        rows = pd.Index(self._items).get_indexer(postings["item"].to_numpy())
        keys = rows << 32 | postings["entry"].to_numpy()
        order = np.lexsort([postings["term"].to_numpy(), keys])
        self._terms, self._weights, thresholds = (
            postings[name].to_numpy()[order] for name in ("term", "weight", "threshold")
        )
        entries, self._entries = np.unique(keys[order], return_inverse=True)
        self._offsets = sizes_to_offsets(np.bincount(rows, minlength=len(self._items)))

        # Add an entry per item for its verbatim n-grams, any one of which meets the threshold.
        verbatim, counts = item_words.ngrams(VERBATIM_WORDS)
        self._entry_items = np.concatenate([entries >> 32, np.arange(len(self._items))])
        self._index = BlockMaxIndex(
            np.concatenate([self._terms, verbatim.view(np.int64)]),
            np.concatenate([self._entries, len(entries) + parent_indices(counts)]),
            np.concatenate(
                [np.minimum(self._weights / thresholds, 1), np.ones(len(verbatim))]
            ),
        )

    def leaks(
        self,
        doc_ids: pa.Array,
        hashes: np.ndarray,
        offsets: np.ndarray,
        min_overlap: float,
    ) -> Batches:
        """Yield matches for documents given as flattened word ``hashes`` and their ``offsets``."""
        rows, matches = [], []
        for (row, size), hits in groupby(
            self._retrieve(hashes, offsets), lambda hit: hit[:2]
        ):
            text = hashes[offsets[row] : offsets[row + 1]]
            doc_ngrams = ngram_hashes(text, size)
            order = np.argsort(doc_ngrams)
            for _, _, item in hits:
                item_parts = [part.of_text(item) for part in self._parts]
                item_ngrams = distinct(ngram_hashes(np.concatenate(item_parts), size))
                starts, ends = (
                    doc_ngrams.searchsorted(item_ngrams, side, order)
                    for side in ("left", "right")
                )
                positions = np.sort(order[concat_ranges(starts, ends - starts)])
                for start, context in _iter_context_windows(
                    text, positions, sum(map(len, item_parts))
                ):
                    if overlaps := _compute_leak_overlaps(
                        item_parts, context, min_overlap
                    ):
                        score = self._bm25(
                            item, text[start : start + 2 * STRIDE + TERM_WORDS - 1]
                        )
                        match = int(self._items[item]), start, score, *overlaps
                        rows.append(row)
                        matches.append(dict(zip(_MATCH_SCHEMA.names, match)))
        if rows:
            match_batch = pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
            yield match_batch.add_column(0, "doc_id", doc_ids.take(rows))

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return candidate matches as sorted (document row, n-gram size, item row) tuples."""
        # Only words in an n-gram shared with some item can match, so only they start query terms.
        is_shared = np.zeros(len(hashes), bool)
        for size, item_ngrams in self._runs.items():
            starts = np.flatnonzero(
                item_ngrams.get_indexer(ngram_hashes(hashes, size)) >= 0
            )
            is_shared[starts[:, None] + np.arange(size)] = True
        cursors = []
        for size in (1, TERM_WORDS, VERBATIM_WORDS):
            terms = ngram_hashes(hashes, size).view(np.int64)
            positions = np.flatnonzero(is_shared[: len(terms)])
            term_ids = self._index.term_numbers(terms[positions])
            rows = np.searchsorted(offsets, positions, "right") - 1
            cursors.append((rows << 32 | term_ids)[term_ids >= 0])
        hits = self._index.search(
            *divmod(distinct(np.hstack(cursors)), 1 << 32), 1 - _ROUNDING_TOLERANCE
        )
        pairs = {(row, int(self._entry_items[entry])) for row, entry, _ in hits}
        return sorted((row, int(self._run_sizes[item]), item) for row, item in pairs)

    def _bm25(self, item: int, passage: np.ndarray) -> float:
        item_slice = slice(*self._offsets[item : item + 2])
        terms = np.concatenate(
            [ngram_hashes(passage, size) for size in (1, TERM_WORDS)]
        )
        weights = self._weights[item_slice] * np.isin(
            self._terms[item_slice], terms.view(np.int64)
        )
        entries = self._entries[item_slice]
        return min(float(np.bincount(entries - entries[0], weights).max()), 1.0)


def _iter_context_windows(
    text: np.ndarray, positions: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset and context of each passage within ``radius`` of sorted ``positions``."""
    starts = np.maximum((positions - radius) // STRIDE - 1, 0)
    ends = np.minimum(positions + radius, len(text) - 1) // STRIDE + 1
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    for offset in (concat_ranges(starts, ends - starts) * STRIDE).tolist():
        yield offset, text[max(offset - radius, 0) : offset + 2 * STRIDE + radius]


def _compute_leak_overlaps(
    parts: list[np.ndarray], text: np.ndarray, min_overlap: float
) -> list[float | None] | None:
    """Return the fraction of each part's words matched in the text, or None if there is no leak."""
    match_counts = [(_count_matched_words(part, text), len(part)) for part in parts]
    passing_counts = [
        count for count, size in match_counts if count >= min_overlap * size
    ]
    if (
        len(passing_counts) == len(parts)
        or max(passing_counts, default=0) >= MIN_STANDALONE_WORDS
        or _has_verbatim_match(parts, text)
    ):
        return [count / size if size else None for count, size in match_counts]
    return None


def _has_verbatim_match(parts: list[np.ndarray], text: np.ndarray) -> bool:
    item_ngrams = ngram_hashes(np.concatenate(parts), VERBATIM_WORDS)
    return bool(np.isin(item_ngrams, ngram_hashes(text, VERBATIM_WORDS)).any())


def _count_matched_words(part: np.ndarray, text: np.ndarray) -> int:
    size = min(MIN_MATCH_WORDS, len(part))
    if not size:
        return 0
    is_match_start = np.isin(ngram_hashes(part, size), ngram_hashes(text, size))
    return int(np.count_nonzero(np.convolve(is_match_start, np.ones(size))))
