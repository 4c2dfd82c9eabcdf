"""Shingling, MinHash signatures, and task-local similarity operations on bounded groups of sets."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from cellgauge.llm.batches import distinct, mix64, sizes_to_offsets, parent_indices
from cellgauge.llm.words import Words, ngram_hashes

NUM_HASHES = 160
HASH_BYTES = 2
HASHES_PER_STEP = 32

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Above this many pairs per set, a matrix product is faster than pairwise intersections.
_DENSE_PAIRS_PER_SET = 4
_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text yields one shingle of all its words. A text with no words is hashed as is.
    """
    words = Words(texts)
    ngrams, counts = words.ngrams(shingle_size)
    sets = [
        distinct(shingles)
        for shingles in np.split(ngrams, sizes_to_offsets(counts)[1:-1])
    ]
    for row in np.flatnonzero(counts == 0):
        hashes = words.of_text(row)
        if not len(hashes):
            text_hash = xxhash.xxh3_64_intdigest((texts[row].as_py() or "").encode())
            hashes = np.array([text_hash], np.uint64)
        sets[row] = ngram_hashes(hashes, len(hashes))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set: ``NUM_HASHES`` values, each truncated to 16 bits."""
    values = np.concatenate(sets).astype(np.uint32)
    offsets = sizes_to_offsets(np.array([len(shingles) for shingles in sets]))[:-1]
    permuted = np.empty_like(values)
    minhashes = np.empty((len(sets), NUM_HASHES), np.uint16)
    for i, multiplier in enumerate(_MULTIPLIERS):
        minhashes[:, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), offsets
        )
    return minhashes


@dataclass(frozen=True)
class Pruning:
    """LSH band size and the minimum number of matching hashes required after each pruning step."""

    band_size: int
    least_matches: tuple[int, ...]

    @classmethod
    def at(cls, threshold: float, tolerance: float) -> "Pruning":
        """Tune banding and pruning to each miss about ``tolerance`` of the pairs at ``threshold``.

        Under a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1),
        so P(similarity >= t) = P(Binomial(n + 1, t) <= m).
        """
        min_matches = []
        for trials in range(HASHES_PER_STEP + 1, NUM_HASHES + 2, HASHES_PER_STEP):
            posteriors = accumulate(
                math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
                for m in range(trials - 1)
            )
            min_matches.append(sum(posterior < tolerance for posterior in posteriors))
        band_sizes = [
            r
            for r in range(1, 17)
            if (1 - threshold**r) ** (NUM_HASHES // r) <= tolerance
        ]
        if not band_sizes:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot keep this tolerance at so low a threshold"
            )
        return cls(max(band_sizes), tuple(min_matches))

    def survivors(
        self,
        minhashes: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs of ``minhashes`` rows that collided in LSH band ``bands[left]``.

        Each pair is kept only in its first matching band, and is dropped as soon as its posterior
        probability of reaching the threshold is too low.
        """
        band_bytes = self.band_size * HASH_BYTES
        band_keys = np.ascontiguousarray(
            minhashes[:, : NUM_HASHES - NUM_HASHES % self.band_size]
        )
        band_keys = band_keys.view(
            f"u{band_bytes}" if band_bytes in (2, 4, 8) else f"S{band_bytes}"
        )
        for band in range(int(bands.max())):
            is_first_match = (band_keys[left, band] != band_keys[right, band]) | (
                bands[left] <= band
            )
            left = left[is_first_match]
            right = right[is_first_match]

        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            values = minhashes[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
            matches += (values[left] == values[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    if len(left) <= _DENSE_PAIRS_PER_SET * len(sets):
        pairs = zip(left, right)
        overlap = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs]
        )
    else:
        overlap = _intersection_sizes(np.concatenate(sets), sizes)[left, right]
    return overlap / (sizes[left] + sizes[right] - overlap)


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component, given edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        edge_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    codes, _ = pd.factorize(shingles)
    is_repeated = np.bincount(codes) > 1
    is_shared = is_repeated[codes]
    rows = parent_indices(sizes)[is_shared]
    columns = (np.cumsum(is_repeated) - 1)[codes[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = int(is_repeated.sum())
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps
