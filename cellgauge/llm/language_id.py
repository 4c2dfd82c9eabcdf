"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cellgauge.llm.batches import (
    Batches,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from cellgauge.llm.scoring import with_scores
from cellgauge.llm.words import Words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their log-priors, and log-probabilities with one row per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, based on the full ``text``.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        is empty. Ties go to the language that sorts first, and identical texts get identical
        results. Existing columns with these two names are overwritten; all others are preserved.
        """
        defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        if not self.languages:
            return documents.withColumns(defaults)
        scored = with_scores(
            documents,
            "lang_pred string, score double",
            lambda: self,
            _predict_languages,
        )
        return scored.withColumns(
            {
                name: when(_has_letter(), col(name)).otherwise(v)
                for name, v in defaults.items()
            }
        )


def fit_language_model(
    documents: DataFrame,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the model on every ``text`` with a non-null ``lang``, without deduplicating rows.

    The model has ``2 ** bucket_bits`` parameters per language, regardless of corpus size. To bound
    its size (64 MB by default), more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    examples = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    doc_counts = dict(examples.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than max_languages={max_languages} different values"
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(1 << bucket_bits))
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                words = Words(batch["text"].filter(pc.equal(batch["lang"], language)))
                word_ids, chars, lengths = words.spellings()
                frequencies = np.repeat(np.bincount(word_ids), lengths)
                for buckets in ngram_buckets(chars, lengths, bucket_bits):
                    totals[language] += np.bincount(
                        buckets, frequencies, 1 << bucket_bits
                    )
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts)
            lang_ids = np.full(len(buckets), languages.index(language))
            yield pa.record_batch(
                {"language": lang_ids, "bucket": buckets, "uses": counts[buckets]}
            )

    bucket_counts = (
        examples.mapInArrow(count_ngrams, "language bigint, bucket bigint, uses double")
        .groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((1 << bucket_bits, len(languages)))
    counts[bucket_counts["bucket"].to_numpy(), bucket_counts["language"].to_numpy()] = (
        bucket_counts["uses"].to_numpy()
    )
    counts[0] = 0
    log_probs = np.log((counts + smoothing) / (counts + smoothing).sum(axis=0))
    # Buckets never seen in training must not favour any language.
    log_probs[~counts.any(axis=1)] = 0
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        log_probs.astype(np.float32)
    )
    return LanguageModel(languages, log_priors, broadcast)


def ngram_buckets(
    chars: np.ndarray, lengths: np.ndarray, bits: int
) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position, one array per n-gram length.

    Words are padded with one blank on each side. Bucket 0 marks positions where no n-gram ends.
    """
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    hashes = np.zeros(len(chars), np.uint32)
    buckets = []
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(chars, lag) + 1
        ) * _HASH_MULTIPLIER
        buckets.append(
            np.where(positions >= lag - 1, np.maximum(hashes >> (32 - bits), 1), 0)
        )
    return buckets


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_languages(model: LanguageModel, texts: pa.Array) -> list:
    """Return the most likely language of each text and its posterior probability.

    Multiplies the sparse text-by-word and word-by-bucket counts by the log-probability matrix.
    """
    log_probs = model.log_probabilities.value
    words = Words(texts)
    word_ids, chars, lengths = words.spellings()
    buckets = ngram_buckets(chars, lengths, len(log_probs).bit_length() - 1)
    word_scores = segment_sums(
        sum(log_probs.take(indices, axis=0) for indices in buckets), lengths
    )
    log_joint = (
        segment_sums(word_scores.take(word_ids, axis=0), words.counts)
        + model.log_priors
    )
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    return [pa.array(model.languages).take(log_joint.argmax(axis=1)), posteriors]
