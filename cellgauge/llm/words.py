"""Vectorized word splitting and hashing for batches of texts.

A word is a run of letters, combining marks and digits, in lower case.
"""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa

from cellgauge.llm.batches import mix64, sizes_to_offsets, concat_ranges

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Words:
    """The words of a text column, flattened into arrays. Null texts have no words.

    ``hashes`` has a 64-bit hash for each word, and ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        self._letters = _normalize_code_points(np.frombuffer(joined, np.uint32))
        boundaries = np.flatnonzero(np.diff(self._letters > 0)) + 1
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        text_offsets = sizes_to_offsets(np.array([len(text) + 1 for text in strings]))
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

        num_chars = len(self._letters)
        polynomials = np.add.reduceat(
            self._letters * _powers(_BASE, num_chars), self._starts
        )
        self.hashes = mix64(
            polynomials * _powers(_INVERSE_BASE, num_chars)[self._starts]
        )

    def spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dictionary-encode the words, so that each distinct word is processed only once.

        Returns every word's id, the concatenated zero-terminated code points of the distinct
        words, and each distinct word's length including the terminator.
        """
        word_ids, unique_hashes = pd.factorize(self.hashes)
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        starts = self._starts[representatives]
        sizes = self._stops[representatives] - starts + 1
        return word_ids, self._letters[concat_ranges(starts, sizes)], sizes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and their count per text."""
        counts = np.maximum(self.counts - n + 1, 0)
        return (
            ngram_hashes(self.hashes, n)[concat_ranges(self.offsets[:-1], counts)],
            counts,
        )

    def of_text(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at ``row``."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sliding window of ``n`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= np.uint64(_BASE)
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Map word characters to their lower-case code points, and all other characters to 0."""
    lookup = np.zeros(int(code_points.max()) + 1, np.uint32)
    for code in {
        *range(min(len(lookup), 256)),
        *pd.unique(code_points[code_points > 255]).tolist(),
    }:
        if unicodedata.category(chr(code))[0] in "LMN":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup.take(code_points)


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``count`` consecutive powers of ``base``, modulo 2**64."""
    low = np.full(1024, base, np.uint64).cumprod()
    high = np.full(count // 1024 + 1, low[-1]).cumprod()
    return np.multiply.outer(high, low).ravel()[:count]
