"""Two interpolated character-level Kneser-Ney models with shared backoff counts.

An n-gram is a character or end-of-word marker together with the preceding characters of its word.
It is packed into one integer, ten bits per character, and zero-padded before the start of the word.
"""

import numpy as np
import pandas as pd

from cellgauge.llm.batches import concat_ranges, segment_sums

ORDER = 6
DISCOUNT = 0.75
BITS = 10

_END_OF_WORD = 1
_ALPHABET_SIZE = 1021

# The n-grams, probabilities, contexts and per-context backoff weights of one order.
# The highest order has one column per class; lower orders have a single shared column.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def encode_char_ngrams(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each position in the output of ``Words.spellings``."""
    symbols = np.where(chars > 0, chars % _ALPHABET_SIZE + 2, _END_OF_WORD).astype(
        np.int64
    )
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << (BITS * lag)
    return suffix(
        ngrams, np.minimum(concat_ranges(np.ones_like(lengths), lengths), ORDER)
    )


def estimate_levels(
    ngrams: np.ndarray, counts: np.ndarray, max_order: int = ORDER
) -> list[Level]:
    """Estimate the models from distinct n-grams and their counts, one column per class.

    Only ``max_order`` is class-specific. Lower orders use continuation counts: the number of
    distinct contexts in which an n-gram appears across all classes.
    """
    tables = [(ngrams, counts)]
    for order in range(max_order - 1, 0, -1):
        suffixes, continuations = np.unique(
            suffix(tables[0][0], order), return_counts=True
        )
        tables.insert(0, (suffixes, continuations[:, None]))

    levels: list[Level] = []
    for ngrams, counts in tables:
        order = np.argsort(ngrams)
        ngrams, counts = ngrams[order], counts[order]
        contexts, sizes = np.unique(ngrams >> BITS, return_counts=True)
        discounted_counts = np.maximum(counts - DISCOUNT, 0)
        totals = segment_sums(discounted_counts, sizes)
        # Classes that have seen a context share a backoff weight, so unseen n-grams favour neither.
        retained_mass = totals.mean(axis=1) / (
            segment_sums(counts, sizes).mean(axis=1) + DISCOUNT
        )
        weights = 1 - retained_mass[:, None] * (totals > 0)
        scales = (1 - weights) / np.where(totals > 0, totals, 1)
        discounted_probs = discounted_counts * np.repeat(scales, sizes, axis=0)
        lower_order_probs = KneserNeyModels(levels).probabilities(
            suffix(ngrams, len(levels))
        )
        probabilities = (
            discounted_probs + np.repeat(weights, sizes, axis=0) * lower_order_probs
        )
        levels.append(
            (ngrams, probabilities.astype("f4"), contexts, weights.astype("f4"))
        )
    return levels


class KneserNeyModels:
    """The output of :func:`estimate_levels`, indexed for lookups."""

    def __init__(self, levels: list[Level]):
        self._levels = [
            (pd.Index(ngrams), probabilities, pd.Index(contexts), weights)
            for ngrams, probabilities, contexts, weights in levels
        ]

    def probabilities(self, ngrams: np.ndarray, order: int | None = None) -> np.ndarray:
        """Return P(last character | context) for each n-gram, one column per class."""
        order = len(self._levels) if order is None else order
        if order == 0:
            return np.full((len(ngrams), 1), 1 / (_ALPHABET_SIZE + 1))
        known_ngrams, probabilities, contexts, weights = self._levels[order - 1]
        indices = known_ngrams.get_indexer(ngrams)
        result = _rows_or_ones(probabilities, indices)
        unseen = ngrams[indices < 0]
        backoff = _rows_or_ones(weights, contexts.get_indexer(unseen >> BITS))
        result[indices < 0] = backoff * self.probabilities(
            suffix(unseen, order - 1), order - 1
        )
        return result


def suffix(ngrams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    """Return the last ``order`` characters of each n-gram."""
    return ngrams & ((1 << (BITS * order)) - 1)


def _rows_or_ones(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.ones((len(indices), table.shape[1]))
    return np.where(indices[:, None] < 0, np.float64(1), table.take(indices, axis=0))
