"""An inverted index that answers threshold queries by block-max WAND (Ding and Suel, 2011)."""

import numpy as np
import pandas as pd

from cellgauge.llm.batches import parent_indices, concat_ranges, find_run_starts

BLOCK_POSTINGS = 16

# Upper bounds are floating-point sums, so allow for this much rounding error.
_SCORE_TOLERANCE = 1e-7


class BlockMaxIndex:
    """An index of (term, entry, weight) postings, with zero-based entry ids."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        term_ids, unique_terms = pd.factorize(terms, sort=True)
        self._terms = pd.Index(unique_terms)
        self._end = int(entries.max(initial=-1)) + 1
        # Every posting list ends in a zero-weight sentinel past the last entry, in its own block.
        sentinels = self._key(np.arange(len(unique_terms)), self._end)
        keys = np.concatenate([self._key(term_ids, entries), sentinels])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weights, np.zeros(len(sentinels))])[order]
        sorted_term_ids, self._entries = np.divmod(self._keys, self._end + 1)

        self._list_starts = find_run_starts(sorted_term_ids)
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_starts)
        list_sizes = np.diff(self._list_starts, append=len(keys))
        positions = concat_ranges(np.zeros_like(list_sizes), list_sizes)
        block_starts = np.flatnonzero(
            (positions % BLOCK_POSTINGS == 0) | (self._entries == self._end)
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id, or -1 if the term is not in the index."""
        return self._terms.get_indexer(terms)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) whose summed term weights reach ``threshold``.

        The arrays hold distinct (query, term id) pairs. Each pair has a cursor into the term's
        posting list, and all queries advance together in vectorized steps.
        """
        results = []
        cursors = self._entries[self._list_starts[term_ids]]
        while len(queries):
            order = np.argsort(self._key(queries, cursors), kind="stable")
            queries = queries[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            pivots = self._pivots(queries, term_ids, cursors, threshold)
            is_active = (pivots < self._end) & (cursors < self._end)
            queries = queries[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
            pivots = pivots[is_active]
            group_starts, group_ids = _group_cursors_by_query(queries)

            # The blocks that could hold the pivot bound its score more tightly than whole lists.
            is_leading = cursors <= pivots
            pivot_keys = self._key(term_ids, pivots)
            blocks = np.searchsorted(self._block_last_keys, pivot_keys)
            upper_bounds = np.add.reduceat(
                self._block_maxima[blocks] * is_leading, group_starts
            )
            is_candidate = (upper_bounds >= threshold - _SCORE_TOLERANCE)[group_ids]

            should_score = is_candidate & is_leading
            postings = np.searchsorted(self._keys, pivot_keys[should_score])
            weights = self._weights[postings] * (
                self._keys[postings] == pivot_keys[should_score]
            )
            scores = np.bincount(group_ids[should_score], weights, len(group_starts))
            hits = scores >= threshold
            matches = (
                queries[group_starts[hits]],
                pivots[group_starts[hits]],
                scores[hits],
            )
            results.extend(zip(*(array.tolist() for array in matches)))

            # If the bound is too low, nothing can match before the next block or the next cursor.
            after_block = self._block_last_keys[blocks] - self._key(term_ids, 0) + 1
            skip_to = np.minimum.reduceat(
                np.where(is_leading, after_block, cursors), group_starts
            )[group_ids]
            targets = np.minimum(np.where(is_candidate, pivots + 1, skip_to), self._end)
            should_advance = cursors < targets
            next_postings = np.searchsorted(
                self._keys, self._key(term_ids[should_advance], targets[should_advance])
            )
            cursors[should_advance] = self._entries[next_postings]
        return results

    def _pivots(
        self,
        queries: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return, per sorted cursor, the first entry where its query could reach ``threshold``."""
        group_starts, group_ids = _group_cursors_by_query(queries)
        maxima = self._list_maxima[term_ids]
        prefix_sums = np.cumsum(maxima)
        meets_threshold = (
            prefix_sums - (prefix_sums - maxima)[group_starts][group_ids]
            >= threshold - _SCORE_TOLERANCE
        )
        return np.minimum.reduceat(
            np.where(meets_threshold, cursors, self._end), group_starts
        )[group_ids]

    def _key(self, prefix: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return prefix * (self._end + 1) + entries


def _group_cursors_by_query(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query's first cursor, and each cursor's group id."""
    group_starts = find_run_starts(queries)
    return group_starts, parent_indices(np.diff(group_starts, append=len(queries)))
