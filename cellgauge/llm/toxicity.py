"""Toxicity scores from two class-conditional Kneser-Ney models.

A text's margin is its log-likelihood per word under the model of toxic documents, minus that
under the model of ordinary ones. The models predict each word character by character, so they
recognise unseen forms of an insult too. Most of a toxic document is ordinary language, and sampling
noise there would outweigh the few informative words. An n-gram therefore gets class-specific
counts only if it is significantly more frequent in toxic documents. Rare and non-significant
n-grams use pooled counts, as do all lower orders.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bit_get,
    bit_or,
    call_function,
    col,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cellgauge.functions.columns import columns
from cellgauge.llm import kneser_ney
from cellgauge.llm.batches import (
    Batches,
    distinct,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from cellgauge.llm.kneser_ney_tables import (
    CLASS_NGRAM_SCHEMA,
    CLASSES,
    ModelTables,
    estimate_tables,
)
from cellgauge.llm.scoring import with_scores
from cellgauge.llm.staging import staged
from cellgauge.llm.words import Words
from cellgauge.operators import joins

# An n-gram is toxic if a G-test at the 0.1% level finds it over twice as frequent in that class.
_RATE_RATIO = 2.0
_CRITICAL_G = 10.83
# Margins are long-tailed. The calibration scale is linear up to this size and logarithmic beyond.
_MARGIN_UNIT = 0.02
_NEWTON_STEPS = 50
_RIDGE = 0.1
# Spark sums log-likelihoods as fixed-point multiples of this, so the result is order-independent.
_LOG_UNIT = 2.0**-28
# Each slot has 64 bits. A fuller bitmap leaves more false positives for the join to drop.
_BITMAP_SLOTS = 1 << 19
# Partitions hold mostly the same n-grams, so each task pre-aggregates several before the shuffle.
_PARTITIONS_PER_TASK = 8

_HEAD_SUMS = "words bigint, ordinary double, toxic double, rest array<bigint>"
_LIKELIHOODS = [f"{name}_ll" for name in CLASSES]


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic curve that turns their margin into a score.

    Models that are too large to broadcast are stored in ``tables``. ``levels`` then holds only
    their head: the most frequent n-grams with their probabilities, which need no join.
    """

    levels: Broadcast
    slope: float = 1.0
    intercept: float = 0.0
    tables: ModelTables | None = None

    def score(self, documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Add ``toxic_ll`` and ``ordinary_ll`` per word, ``score`` (0 to 1) and ``predicted``.

        Scoring uses only ``text``, without truncation. A null text or one without words has score
        0 and log-likelihoods 0. Identical texts get identical scores, and a score of exactly 0.5
        counts as toxic. Existing columns with these four names are replaced; all others are kept.

        If ``keep`` is given, only those input columns are kept. They should be narrow, like an
        id: a large model carries them through its joins so that it scans the documents only once.
        """
        levels = self.levels
        if self.tables:
            scored = _with_joined_likelihoods(documents, levels, self.tables, keep)
        else:
            scored = with_scores(
                documents,
                "ordinary_ll double, toxic_ll double",
                lambda: kneser_ney.KneserNeyModels(levels.value),
                _log_likelihoods,
            )
        if keep:
            scored = scored.select(*columns(keep), *_LIKELIHOODS)
        probability = 1 / (
            1 + exp(-(self.slope * _scaled_likelihood_margin() + self.intercept))
        )
        score = when(col("ordinary_ll") < 0, probability).otherwise(0.0)
        return scored.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Keep the rows that are not predicted to be toxic, with their columns unchanged."""
        scored = self.score(documents.select(struct("*").alias("row"), "text"))
        return scored.where(col("predicted") == 0).select("row.*")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_ngrams: int = 500_000
) -> ToxicityModel:
    """Fit a model on every document that ``labels`` marks as ``toxic`` (1) or not (0).

    All labelled text is counted, and the model keeps every n-gram. At most ``max_ngrams`` of each
    order are broadcast, and the others are scored by joins. Apart from rounding, scores do not
    depend on that limit.

    Null ids and null labels are ignored, and a document with both labels is toxic. Documents are
    not deduplicated. Without any toxic example, no text is predicted to be toxic.
    """
    examples = _join_labels(documents, labels)
    model = _fit_language_models(_ngram_counts(examples), max_ngrams)

    scored = model.score(examples, keep=["toxic"])
    # The margin is log-scaled, so there are at most a few thousand bins to collect.
    bins = (
        scored.groupBy(F.round(_scaled_likelihood_margin(), 2), "toxic")
        .count()
        .collect()
    )
    slope, intercept = _fit_logistic_curve(np.array(sorted(bins), float))
    return replace(model, slope=slope, intercept=intercept)


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``toxic`` flag of each labelled document."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    label_lookup = joins.LookupTable(doc_labels, ["doc_id"])
    texts = documents.select("doc_id", "text")
    if label_lookup.size_bytes <= joins.BROADCAST_BYTES:
        return label_lookup.attach(texts).select("text", "toxic")
    # This join shuffles texts, so drop most unlabelled ones first and stage it to run only once.
    examples = label_lookup.attach(
        _prefilter_by_label_bitmap(texts, label_lookup.table)
    )
    return staged(examples.select("text", "toxic"), "examples")


def _prefilter_by_label_bitmap(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter by a bitmap of the labels' hashed ids, which keeps every text that has a label."""
    if texts.schema["doc_id"].dataType != labels.schema["doc_id"].dataType:
        # Equal ids of different types have different hashes.
        return texts
    id_hash = xxhash64("doc_id")
    slot = pmod(id_hash, lit(_BITMAP_SLOTS)).alias("slot")
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = labels.groupBy(slot).agg(bit_or(bit_mask).alias("bits"))
    joined = texts.select("*", slot).join(F.broadcast(bitmap), "slot")
    return joined.where(bit_get("bits", bit_index) == 1).select(texts.columns)


def _ngram_counts(examples: DataFrame) -> DataFrame:
    """Return each ``ngram`` with one count column per class."""
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    texts = examples.coalesce(
        max(parallelism, examples.rdd.getNumPartitions() // _PARTITIONS_PER_TASK)
    )
    counts = texts.mapInArrow(
        _count_ngrams, "ngram bigint, ordinary bigint, toxic bigint"
    )
    totals = [F.sum(name).alias(name) for name in CLASSES]
    return staged(counts.groupBy("ngram").agg(*totals), "ngrams")


def _fit_language_models(counts: DataFrame, max_ngrams: int) -> ToxicityModel:
    broadcast = counts.sparkSession.sparkContext.broadcast
    num_ngrams, *totals = counts.agg(F.count("*"), *map(F.sum, CLASSES)).first()
    class_totals = np.array([total or 0 for total in totals])
    if num_ngrams <= max_ngrams:
        ngrams, class_counts = _to_ngram_arrays(counts.toArrow())
        adjusted_counts = _pool_counts_unless_toxic(class_counts, class_totals)
        return ToxicityModel(
            broadcast(kneser_ney.estimate_levels(ngrams, adjusted_counts))
        )

    adjusted_counts = counts.mapInArrow(
        partial(_adjust_count_batches, class_totals), CLASS_NGRAM_SCHEMA
    )
    tables = estimate_tables(adjusted_counts, max_ngrams)
    head = tables.probabilities(_select_top_ngrams(counts, max_ngrams))
    return ToxicityModel(broadcast([_to_ngram_arrays(head.toArrow())]), tables=tables)


def _to_ngram_arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return table["ngram"].to_numpy(), np.column_stack(
        [table[name].to_numpy() for name in CLASSES]
    )


def _scaled_likelihood_margin() -> Column:
    return asinh((col("toxic_ll") - col("ordinary_ll")) / _MARGIN_UNIT)


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per class.

    Words are deduplicated per document, so no single text can make a word significant.
    """
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        word_ids, code_points, sizes = words.spellings()
        if not len(sizes):
            continue
        rows, doc_word_ids = np.divmod(
            distinct(parent_indices(words.counts) * len(sizes) + word_ids), len(sizes)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        ngram_indices, ngrams = pd.factorize(
            kneser_ney.encode_char_ngrams(code_points, sizes)
        )
        counts = {"ngram": ngrams}
        for name, mask in (("ordinary", ~is_toxic), ("toxic", is_toxic)):
            doc_freqs = np.repeat(
                np.bincount(doc_word_ids[mask], minlength=len(sizes)), sizes
            )
            counts[name] = np.bincount(ngram_indices, doc_freqs).astype(np.int64)
        yield pa.record_batch(counts)


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Return up to ``max_ngrams`` of the most frequent n-grams, dropping ties across the limit."""
    total = (col("ordinary") + col("toxic")).alias("total")
    cumulative_ngrams, cutoff = 0, 0
    for count, num_ngrams in (
        counts.groupBy(total).count().orderBy(desc("total")).take(max_ngrams + 1)
    ):
        cumulative_ngrams += num_ngrams
        if cumulative_ngrams > max_ngrams:
            cutoff = count
            break
    return counts.where(total > cutoff)


def _adjust_count_batches(class_totals: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        ngrams, counts = _to_ngram_arrays(batch)
        adjusted_counts = _pool_counts_unless_toxic(counts, class_totals).astype(float)
        yield pa.record_batch(
            {"ngram": ngrams, **dict(zip(CLASSES, adjusted_counts.T))}
        )


def _pool_counts_unless_toxic(
    counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Scale the class counts of toxic n-grams to the corpus size, and pool all other counts."""
    totals = counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.repeat(totals, 2, axis=1)
    class_shares = class_totals / class_totals.sum()
    weighted_shares = class_shares * [1, _RATE_RATIO]
    expected = totals * weighted_shares / weighted_shares.sum()
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    is_toxic = (counts[:, 1] > expected[:, 1]) & (g_statistic > _CRITICAL_G)
    return np.where(is_toxic[:, None], counts / class_shares, totals)


def _log_likelihoods(
    models: kneser_ney.KneserNeyModels, texts: pa.Array
) -> list[np.ndarray]:
    words = Words(texts)
    word_ids, code_points, sizes = words.spellings()
    ngram_indices, ngrams = pd.factorize(
        kneser_ney.encode_char_ngrams(code_points, sizes)
    )
    word_ll = segment_sums(
        np.log(models.probabilities(ngrams)).take(ngram_indices, axis=0), sizes
    )
    text_ll = segment_sums(word_ll.take(word_ids, axis=0), words.counts)
    return list(text_ll.T / np.maximum(words.counts, 1))


def _with_joined_likelihoods(
    documents: DataFrame, head: Broadcast, tables: ModelTables, keep: Sequence[str]
) -> DataFrame:
    """Add the log-likelihoods, scoring head n-grams map-side and tail n-grams with a join."""
    text = col("text").cast("string")
    digest = unhex(sha2(text, 256))
    tag = struct(*columns(keep)) if keep else digest
    texts = documents.select(tag.alias("tag"), text.alias("text"))
    schema = StructType([texts.schema["tag"], *StructType.fromDDL(_HEAD_SUMS)])
    texts = texts.mapInArrow(partial(_score_head_ngrams, head), schema)
    if keep:
        return _add_tail_likelihoods(texts, tables).select("tag.*", *_LIKELIHOODS)

    # Full rows are too wide to carry through the joins, so join the scores back on the text digest.
    likelihoods = _add_tail_likelihoods(texts.dropDuplicates(["tag"]), tables)
    join_key = f"digest_{uuid.uuid4().hex}"
    keyed_docs = documents.drop(*_LIKELIHOODS).withColumn(join_key, digest)
    return (
        joins.LookupTable(likelihoods.withColumnRenamed("tag", join_key), [join_key])
        .attach(keyed_docs, "left")
        .drop(join_key)
    )


def _add_tail_likelihoods(texts: DataFrame, tables: ModelTables) -> DataFrame:
    """Return each row's ``tag`` and per-word log-likelihoods over its head and tail n-grams."""
    # Use a surrogate key, since the tag would dominate the size of each shuffled row.
    texts = staged(
        texts.withColumn("number", monotonically_increasing_id()), "head-sums"
    )

    # Only tail n-grams are joined, so the frequent ones cannot skew the join.
    tail = texts.select("number", explode("rest").alias("ngram"))
    fixed_point_logs = [
        rint(log(c) / _LOG_UNIT).cast("bigint").alias(c) for c in CLASSES
    ]
    log_probs = tables.probabilities(tail.select("ngram").distinct()).select(
        "ngram", *fixed_point_logs
    )
    tail = tail.join(log_probs, "ngram").groupBy("number")
    tail = tail.agg(*[F.sum(c).alias(f"rest_{c}") for c in CLASSES])
    totals = texts.join(tail, "number", "left").fillna(0)
    word_count = greatest("words", lit(1))
    per_word_ll = [
        (col(c) + col(f"rest_{c}") * _LOG_UNIT) / word_count for c in CLASSES
    ]
    return totals.select("tag", *per_word_ll).toDF("tag", *_LIKELIHOODS)


def _score_head_ngrams(head: Broadcast, batches: Batches) -> Batches:
    """Yield each text's log-likelihoods over its head n-grams, and a list of its tail n-grams."""
    ((head_ngrams, probabilities),) = head.value
    head_index = pd.Index(head_ngrams)
    # Tail n-grams get index -1, which selects the trailing row of zeros.
    log_probs = np.vstack([np.log(probabilities), np.zeros(len(CLASSES))])
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        word_ids, code_points, sizes = words.spellings()
        ngrams = kneser_ney.encode_char_ngrams(code_points, sizes)
        ngram_indices = head_index.get_indexer(ngrams)
        word_ll = segment_sums(log_probs.take(ngram_indices, axis=0), sizes)
        text_ll = segment_sums(word_ll.take(word_ids, axis=0), words.counts)

        tail_counts = segment_sums(ngram_indices < 0, sizes).astype(np.int64)
        tail_ngrams = ngrams[ngram_indices < 0][
            concat_ranges(
                sizes_to_offsets(tail_counts)[word_ids], tail_counts[word_ids]
            )
        ]
        offsets = sizes_to_offsets(tail_counts[word_ids])[words.offsets]
        yield pa.record_batch(
            {
                "tag": batch["tag"],
                "words": words.counts,
                **dict(zip(CLASSES, text_ll.T)),
                "rest": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), tail_ngrams
                ),
            }
        )


def _fit_logistic_curve(bins: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept to rows of scaled margin, label and count.

    Weak L2 regularization towards an increasing curve keeps them finite when the classes are
    separable. Both are clamped so that a text with a non-positive margin always scores below 0.5.
    """
    margins, labels, counts = bins.reshape(-1, 3).T
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, -1.0])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * (weights - prior)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(max(weights[0], 0)), float(min(weights[1], prior[1]))
