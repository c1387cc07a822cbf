"""Two-stage suffix array construction over a single task's bytes.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order of
the L-type suffixes is induced in one scan over the first-byte buckets (Itoh and Tanaka, 1999, with
the suffix types of Ko and Aluru, 2003). Comparisons stop at a given depth, since callers only need
matches of that length, so highly repetitive text does not degrade performance.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from papertwine.llm import arrays

_COMPARE_BATCH_SIZE = 1 << 13


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes of ``text``, sorted by their first ``depth`` bytes."""
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    run_bounds = arrays.run_offsets(text)
    run_values = text[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    is_s_type = np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), run_lengths
    )
    buckets = arrays.lengths_to_offsets(np.bincount(text, minlength=256))
    _sort_s_type_suffixes(text, depth, np.flatnonzero(is_s_type), buckets, suffix_array)
    n_equal_before = np.zeros(len(text), np.int32)
    n_equal_before[run_bounds[1:] - 1] = run_lengths - 1
    _induce_l_type_suffixes(text, n_equal_before, buckets, suffix_array)
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    prefixes = _prefix_view(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        suffixes = suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]
        rows = prefixes[suffixes].view(np.uint8).reshape(-1, depth + 1)
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        min_lengths = len(text) - np.maximum(suffixes[1:], suffixes[:-1])
        lcp[start : start + _COMPARE_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), min_lengths
        )
    return lcp


def _sort_s_type_suffixes(
    text: np.ndarray,
    depth: int,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    suffix_array: np.ndarray,
) -> None:
    """Stage one: sort the S-type suffixes into the tail of each bucket."""
    prefixes = _prefix_view(text, depth)
    suffixes, counts = _bucket_by_first_byte(text, suffixes)
    bounds = arrays.lengths_to_offsets(counts)
    for byte in np.flatnonzero(counts):
        members = suffixes[bounds[byte] : bounds[byte + 1]]
        end = buckets[byte + 1]
        suffix_array[end - len(members) : end] = members[
            np.argsort(prefixes[members], kind="stable")
        ]


def _induce_l_type_suffixes(
    text: np.ndarray,
    n_equal_before: np.ndarray,
    buckets: np.ndarray,
    suffix_array: np.ndarray,
) -> None:
    """Stage two: scan buckets in order, inserting L-type predecessors at their bucket heads."""
    heads = buckets[:-1].copy()
    suffix_array[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    for byte in np.flatnonzero(np.diff(buckets)):
        # Suffixes induced from lower buckets start at the last byte of a run. The rest of each
        # run follows, ordered by distance from the end of the run.
        run_ends = suffix_array[buckets[byte] : heads[byte]]
        n_remaining = n_equal_before[run_ends]
        distances = arrays.concat_ranges(1, n_remaining)
        run_suffixes = (np.repeat(run_ends, n_remaining) - distances)[
            np.argsort(distances, kind="stable")
        ]
        suffix_array[heads[byte] : heads[byte] + len(run_suffixes)] = run_suffixes

        prev = suffix_array[buckets[byte] : buckets[byte + 1]] - 1
        l_suffixes, counts = _bucket_by_first_byte(
            text, prev[(prev >= 0) & (text[prev] > byte)]
        )
        suffix_array[arrays.concat_ranges(heads, counts)] = l_suffixes
        heads += counts


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_bytes = text[suffixes]
    return suffixes[np.argsort(first_bytes, kind="stable")], np.bincount(
        first_bytes, minlength=256
    )


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of each suffix's first ``depth`` bytes as a zero-padded fixed-width string."""
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    return sliding_window_view(padded, depth).view(f"S{depth}")[:, 0]
