"""Optimize the bit layout of covering masks for the character distribution of a corpus.

If a character occurs in a fraction ``p`` of all texts, two unrelated texts agree on it with
probability ``p ** 2 + (1 - p) ** 2``. They collide on a mask if they agree on every character it
selects. The covering guarantee holds for any labeling, so labels and partitions are assigned
greedily to minimize collisions, most discriminative character first. A larger radius needs fewer
partitions and so selects more characters per mask, but requires many more masks. The radius is
chosen to minimize the combined cost of signature rows and joined rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from papertwine.functions.numbers import EPSILON

WORD_BITS = 64
CANDIDATE_RADII = range(5, 11)
# Sets halved this many times or more would overflow a 64-bit word, so the layout excludes them.
PARTITION_LEVELS = 3
# Approximate cost of shuffling one signature, relative to comparing one pair of sketches.
SIGNATURE_COST = 15


class BitLayout(NamedTuple):
    """Characters with a dedicated bit (``letters``), and each bit's partition (``lots``) and label."""

    radius: int
    letters: tuple[int, ...]
    lots: tuple[int, ...]
    labels: tuple[int, ...]


def choose_layout(
    sample: Sequence[Sequence[int]], threshold: float, block_size: float
) -> BitLayout:
    """Return the cheapest layout for sets like ``sample``, each compared to ``block_size`` others."""
    doc_counts = Counter(char for chars in sample for char in chars)
    chars = sorted(
        doc_counts, key=lambda char: (abs(2 * doc_counts[char] - len(sample)), char)
    )
    chars = tuple(chars[:WORD_BITS])
    frequencies = np.zeros(WORD_BITS)
    frequencies[: len(chars)] = [doc_counts[char] / len(sample) for char in chars]
    best_layout, best_cost = None, np.inf
    for radius in CANDIDATE_RADII:
        usage = _mask_usage(Counter(map(len, sample)), threshold, radius)
        shuffle_cost = 2 * SIGNATURE_COST * usage.sum()
        if shuffle_cost < best_cost:
            partitions, labels, collisions = _assign_bits(
                frequencies**2 + (1 - frequencies) ** 2, usage**2
            )
            if (cost := shuffle_cost + block_size * collisions) < best_cost:
                best_layout = BitLayout(radius, chars, partitions, labels)
                best_cost = cost
    return best_layout


def _mask_usage(size_counts: Counter, threshold: float, radius: int) -> np.ndarray:
    """Return the fraction of sets that use each mask, in row ``2 ** level + partition``."""

    def max_distance(size: int) -> int:
        return int(size * (1 - threshold) / threshold + EPSILON)

    usage = np.zeros((1 << PARTITION_LEVELS, 2 << radius))
    for size, count in size_counts.items():
        size_bounds = math.ceil(size * threshold - EPSILON), size
        min_level, max_level = (
            (max_distance(bound) // (radius + 1)).bit_length() for bound in size_bounds
        )
        for level in range(min_level, min(max_level + 1, PARTITION_LEVELS)):
            for partition in range(1 << level):
                partition_radius = max(max_distance(size) - partition >> level, 0)
                usage[(1 << level) + partition, 1 : 2 << partition_radius] += (
                    count / size_counts.total()
                )
    return usage


def _assign_bits(
    match_probs: np.ndarray, collision_probs: np.ndarray
) -> tuple[tuple, tuple, float]:
    """Return each bit's partition and label, and the expected collisions per unrelated pair."""
    mask_ids = np.arange(collision_probs.shape[1])
    partition_counts = 1 << np.arange(PARTITION_LEVELS)
    mask_membership = (np.bitwise_count(mask_ids[:, None] & mask_ids) & 1).astype(float)
    partition_rows = (
        partition_counts + np.arange(partition_counts[-1])[:, None] % partition_counts
    )
    assignments = []
    for match_prob in match_probs:
        partition, label = divmod(
            int(
                (collision_probs[partition_rows].sum(axis=1) @ mask_membership).argmax()
            ),
            len(mask_ids),
        )
        collision_probs[partition_rows[partition]] *= np.where(
            mask_membership[label], match_prob, 1
        )
        assignments.append((partition, label))
    return *zip(*assignments, strict=True), float(collision_probs.sum())
