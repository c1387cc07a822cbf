"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array.

``offsets`` always has one more element than there are segments, and spans are half-open.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to indices into a table of ``2 ** bits`` buckets."""
    return ((hashes * _MIX_MULTIPLIER_1) >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ID at each position. Intended for a small number of positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is true inside the spans, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true value in ``mask`` to the right to cover ``width`` elements."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated


def batches_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a list into spans that cost at most ``limit`` plus the cost of their last element."""
    return pairwise(run_offsets(lengths_to_offsets(costs)[:-1] // limit).tolist())


def build_occupancy_filter(table: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter that cheaply rejects most values not in ``table``."""
    bits = min(len(table).bit_length() + 4, 24)
    occupancy_filter = np.zeros(1 << bits, bool)
    occupancy_filter[top_bits(table, bits)] = True
    return occupancy_filter


def lookup_sorted(
    table: np.ndarray, keys: np.ndarray, occupancy_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in the sorted ``table`` and return the key and table indices of the matches.

    For repeated lookups in one table, pass the result of :func:`build_occupancy_filter`.
    """
    occupancy_filter = (
        build_occupancy_filter(table) if occupancy_filter is None else occupancy_filter
    )
    candidate_idx = np.flatnonzero(
        occupancy_filter[top_bits(keys, len(occupancy_filter).bit_length() - 1)]
    )
    table_idx = np.minimum(np.searchsorted(table, keys[candidate_idx]), len(table) - 1)
    found = table[table_idx] == keys[candidate_idx]
    return candidate_idx[found], table_idx[found]


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-gram starting at each element, for each n from 1 to ``max_n``.

    N-grams that would cross into the next segment are zero-padded instead.
    """
    hashes, shifted = [values], values
    last_idx = offsets[1:][np.diff(offsets) > 0] - 1
    for _ in range(1, max_n):
        shifted = np.roll(shifted, -1)
        shifted[last_idx] = 0
        hashes.append(hashes[-1] * GOLDEN_GAMMA + shifted)
    return hashes


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a ``width``-element window fits its segment."""
    return spans_to_mask(
        offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[-1]
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in O(log width) passes."""
    hashes = values.astype(np.uint64)
    steps = list(_doubling_steps(width))
    for step, factor in zip(steps, mix64(np.arange(len(steps))) | 1, strict=True):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes * GOLDEN_GAMMA


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
