"""A BM25 inverted index with batched block-max WAND search.

Posting lists are split into blocks over fixed entry ranges, and each block stores its maximum
weight (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query first sums these
maxima and prunes every range whose upper bound is below the threshold. In the remaining ranges,
WAND advances its cursors from pivot to pivot and scores only the entries on which they align. All
queries advance in lockstep, so each step is one vectorized operation. Pruning never drops an entry
that scores above the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from papertwine.llm import arrays

# Standard BM25 constants for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Passages are long queries whose block maxima add up quickly, so pruning needs small blocks.
BLOCK_ENTRIES = 4

_BLOCKS_PER_BATCH = 1 << 16
_NO_PIVOT = np.iinfo(np.int32).max
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """An inverted index built from parallel ``terms`` and ``entries`` arrays, one value per token.

    Term and entry IDs are contiguous from 0, and ``idf`` has one value per term. Scores are
    normalized by the entry's score against itself, so one threshold works for all entries.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        lengths = np.bincount(entries)
        self._ranges = len(lengths) // BLOCK_ENTRIES + 1
        stride = self._ranges * BLOCK_ENTRIES
        self._postings, term_freqs = np.unique(
            terms * stride + entries, return_counts=True
        )
        terms, self._entries = np.divmod(self._postings, stride)
        length_norm = K1 * (1 - B + B * lengths[self._entries] / mean_length)
        weights = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]
        self._block_bounds = arrays.run_offsets(self._postings // BLOCK_ENTRIES)
        block_starts = self._block_bounds[:-1]
        self._block_range = self._entries[block_starts] // BLOCK_ENTRIES
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._term_blocks = np.searchsorted(
            terms[block_starts], np.arange(len(idf) + 1)
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every pair that scores at least ``threshold``.

        Each query is a segment of distinct ``terms``, delimited by ``offsets``.
        """
        threshold -= _ROUNDING_TOLERANCE
        first_blocks = self._term_blocks[terms]
        block_counts = self._term_blocks[terms + 1] - first_blocks
        costs = arrays.segment_sums(block_counts, offsets, np.int64)
        for start, end in arrays.batches_by_cost(costs, _BLOCKS_PER_BATCH):
            span = slice(offsets[start], offsets[end])
            blocks = arrays.concat_ranges(first_blocks[span], block_counts[span])
            # A cell is a (query, entry range) pair. Only cells that have a block get an ID.
            query_keys = np.repeat(
                np.arange(start, end) * self._ranges, costs[start:end]
            )
            cell_keys, cells = np.unique(
                query_keys + self._block_range[blocks], return_inverse=True
            )
            is_candidate = np.bincount(cells, self._block_max[blocks]) >= threshold
            candidate_idx = np.flatnonzero(is_candidate[cells])
            for cell, entry, score in self._wand(
                cells[candidate_idx], blocks[candidate_idx], threshold
            ):
                yield int(cell_keys[cell] // self._ranges), entry, score

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = np.argsort(
                cells * BLOCK_ENTRIES + self._entries[cursors] % BLOCK_ENTRIES
            )
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            cursor_entries = self._entries[cursors]
            group_offsets = arrays.run_offsets(cells)
            group_starts = group_offsets[:-1]
            group_ids = arrays.segment_ids(group_offsets)

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            upper_bounds = self._block_max[blocks]
            prefix_sums = np.cumsum(upper_bounds)
            meets_threshold = (
                prefix_sums - (prefix_sums - upper_bounds)[group_starts][group_ids]
                >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, cursor_entries, _NO_PIVOT), group_starts
            )
            is_aligned = cursor_entries[group_starts] == pivots
            scored_idx = np.flatnonzero(
                is_aligned[group_ids] & (cursor_entries == pivots[group_ids])
            )
            scores = np.bincount(
                group_ids[scored_idx],
                self._weights[cursors[scored_idx]],
                len(group_starts),
            )
            for hit in np.flatnonzero(scores >= threshold):
                yield int(cells[group_starts[hit]]), int(pivots[hit]), round(
                    float(scores[hit]), 9
                )

            lag = (pivots + is_aligned)[group_ids] - cursor_entries
            has_pivot = (pivots != _NO_PIVOT)[group_ids]
            lagging_idx = np.flatnonzero(has_pivot & (lag > 0))
            target_postings = self._postings[cursors[lagging_idx]] + lag[lagging_idx]
            cursors[lagging_idx] = np.searchsorted(self._postings, target_postings)
            active_idx = np.flatnonzero(
                has_pivot & (cursors < self._block_bounds[blocks + 1])
            )
            cells = cells[active_idx]
            blocks = blocks[active_idx]
            cursors = cursors[active_idx]
