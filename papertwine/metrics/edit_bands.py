"""Edit similarity using locality-sensitive hashing (LSH), for thresholds too low for exact search.

An edit changes at most two character bigrams. At edit rate ``e``, similar texts thus retain
``1 - 2e`` of their bigrams wherever the edits occur, giving a Jaccard similarity of
``j = (1 - 2e) / (1 + 2e)``. A *band* of three MinHashes collides with probability ``j ** 3``, and
the band count is chosen so that ``1 - (1 - j ** 3) ** bands`` reaches the target recall.

Unrelated texts also share many bigrams, but at different positions, so a bigram only matches within
its *zone*, a sixth of the text. Substitutions, and evenly distributed edits of any kind, leave
bigrams in their zones. Clustered insertions or deletions do not, but they leave long substrings
unchanged. Additional bands over trigrams, without zones, cover that case and are sized likewise.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode

from papertwine.functions.numbers import EPSILON
from papertwine.metrics.base import InMemoryJoinSpec, SignatureScheme
from papertwine.metrics.edit import HIGH_THRESHOLD, EditSimilarity
from papertwine.metrics.letter_counts import LetterCountSketch

ROWS_PER_BAND = 3
ZONES = 6
# Number of zone boundary offsets, assigned to bands round-robin.
ZONE_SHIFTS = 8
# Below this threshold, too few bigrams are guaranteed to be preserved for LSH to be worthwhile.
MIN_THRESHOLD = 0.65

_TEXT_BATCH_SIZE = 1024
_COLLISION_BATCH_SIZE = 1 << 19
# Each entry in a tile's index is a signature with its low bits replaced by the text's row position.
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Serialize this module with the UDF so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ApproximateEditSimilarity(EditSimilarity):
    """Edit similarity with exact scores and an approximate search that may miss a few pairs.

    ``recall`` is the probability of finding a pair exactly at the threshold, in the worst cases
    described in the module docstring. More similar pairs are almost always found, and identical
    texts always are. Results are deterministic. Exact search is used when it costs no more.
    """

    recall: float = 0.98

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1:
            raise ValueError(f"recall must be in (0, 1), got {self.recall}")

    def signatures(self, threshold: float) -> SignatureScheme:
        if MIN_THRESHOLD <= threshold < HIGH_THRESHOLD:
            return EditBandSignatures(threshold, self.recall)
        return super().signatures(threshold)


@dataclass(frozen=True)
class EditBandSignatures(SignatureScheme):
    """Emits one signature per LSH band, regardless of text length."""

    threshold: float
    recall: float
    letters: LetterCountSketch = LetterCountSketch(depth=5)

    @property
    def bands(self) -> tuple[int, int]:
        """Return the band counts needed for evenly distributed edits and for clustered edits."""
        edit_rate = 1 - self.threshold
        # The worst-case cluster deletes every other character, each time removing two trigrams
        # and adding one.
        similarities = (1 - 2 * edit_rate) / (1 + 2 * edit_rate), (
            1 - 2 * edit_rate
        ) / (1 + edit_rate)
        return tuple(
            math.ceil(
                math.log(1 - self.recall) / math.log(1 - similarity**ROWS_PER_BAND)
            )
            for similarity in similarities
        )

    def sketch(self, profiles: DataFrame) -> DataFrame:
        return self.letters.sketch(profiles)

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        bands = self.bands

        def compute_hashes(texts: pa.Array) -> pa.Array:
            batches = (
                texts[n : n + _TEXT_BATCH_SIZE]
                for n in range(0, len(texts), _TEXT_BATCH_SIZE)
            )
            hashes = np.concatenate(
                [band_hashes(batch.to_pylist(), *bands) for batch in batches]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * sum(bands), hashes.ravel()
            )

        signatures = arrow_udf(compute_hashes, "array<bigint>")("text")
        return profiles.withColumn("signature", explode(signatures))

    def plausible(self, left: str, right: str) -> Column:
        return self.letters.may_reach(left, right, self.threshold)

    def most_signatures(self, side: str, num_texts: int, num_chars: int) -> float:
        return num_texts * sum(self.bands)

    def holding(self) -> InMemoryJoinSpec:
        join = partial(join_bands, bands=self.bands, threshold=self.threshold)
        return InMemoryJoinSpec(signature_bytes=8, meetings=64_000_000, join=join)


def join_bands(
    held: pa.Table, streamed: pa.Table, bands: tuple[int, int], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join the build side (``held``) with the probe side (``streamed``) on LSH band hashes.

    Yield batches of (build row positions, probe row positions, shared band counts) for the
    distinct pairs that share at least one band and pass the sketch filter.
    """
    if not (len(held) and len(streamed)):
        return
    index = np.empty((len(held), sum(bands)), np.uint64)
    for positions, keys in _iter_band_keys(held, bands):
        index[positions] = keys | positions[:, None].astype(np.uint64)
    index = index.ravel()
    index.sort()
    sketches = [
        [field.to_numpy() for field in table["sketch"].flatten()]
        for table in (held, streamed)
    ]
    for positions, keys in _iter_band_keys(streamed, bands):
        sort_order, (starts, counts) = keys.argsort(axis=None), np.empty(
            (2, *keys.shape), np.int64
        )
        sorted_keys = keys.ravel()[sort_order]
        starts.ravel()[sort_order] = lower_bounds = index.searchsorted(sorted_keys)
        counts.ravel()[sort_order] = (
            index.searchsorted(sorted_keys | _POSITION_MASK, "right") - lower_bounds
        )
        collision_counts = counts.sum(axis=1)
        split_points = (
            np.flatnonzero(np.diff(collision_counts.cumsum() // _COLLISION_BATCH_SIZE))
            + 1
        )
        for batch in np.split(np.arange(len(positions)), split_points):
            start = starts[batch].ravel()
            count = counts[batch].ravel()
            entries = index[
                (start + count - count.cumsum()).repeat(count) + np.arange(count.sum())
            ]
            packed_pairs = (entries & _POSITION_MASK).astype(
                np.int64
            ) << 32 | positions[batch].repeat(collision_counts[batch])
            pairs, hit_counts = np.unique(packed_pairs, return_counts=True)
            pair_positions = pairs >> 32, pairs & 0xFFFFFFFF
            is_candidate = _may_reach_threshold(*sketches, *pair_positions, threshold)
            yield pair_positions[0][is_candidate], pair_positions[1][
                is_candidate
            ], hit_counts[is_candidate]


def _iter_band_keys(
    texts: pa.Table, bands: tuple[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row positions and their band keys, scoped to each row's block."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts.slice(start, _TEXT_BATCH_SIZE)
        keys = (
            band_hashes(batch["text"].to_pylist(), *bands)
            ^ batch["block"].to_numpy()[:, None]
        )
        yield start + np.arange(len(batch)), keys.astype(
            np.uint64, order="C"
        ) * _HASH_MULTIPLIER & ~_POSITION_MASK


def _may_reach_threshold(
    build_fields: list,
    probe_fields: list,
    build_rows: np.ndarray,
    probe_rows: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Evaluate :meth:`LetterCountSketch.may_reach` in NumPy for pairs of row positions."""
    lengths = build_fields[0][build_rows], probe_fields[0][probe_rows]
    length_diff = lengths[0] - lengths[1]
    max_edits = np.maximum(*lengths) * (1.0 - threshold) + EPSILON
    num_missing = -(length_diff + 1 >> 1)
    num_added = -(1 - length_diff >> 1)
    for build_bitmaps, probe_bitmaps in zip(
        build_fields[1:], probe_fields[1:], strict=True
    ):
        build_bits = build_bitmaps[build_rows].view(np.uint64)
        probe_bits = probe_bitmaps[probe_rows].view(np.uint64)
        num_missing += np.bitwise_count(build_bits & ~probe_bits)
        num_added += np.bitwise_count(probe_bits & ~build_bits)
    return (
        (abs(length_diff) <= max_edits)
        & (num_missing <= max_edits)
        & (num_added <= max_edits)
    )


def band_hashes(
    texts: list[str], num_bigram_bands: int, num_trigram_bands: int
) -> np.ndarray:
    """Compute MinHash LSH signatures, with one row per text and one column per band."""
    # Pad each side with two NULs so the first and last characters appear in as many n-grams as
    # the others.
    code_points = np.frombuffer(
        "\0\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    bigrams = code_points[1:-1].astype(np.uint64) << 21 | code_points[2:]
    trigrams = bigrams << 21 | code_points[:-2]
    lengths = np.array([len(text) + 2 for text in texts])
    starts = np.cumsum(lengths) - lengths
    relative_pos = (np.arange(len(bigrams)) - starts.repeat(lengths)) / lengths.repeat(
        lengths
    )
    # Every text ends with the same padding-only bigram, so replace it with the preceding bigram.
    ends = starts + lengths - 1
    bigrams[ends], relative_pos[ends] = bigrams[ends - 1], relative_pos[ends - 1]
    zoned_bigrams = [
        _mix_to_uint32(
            bigrams << 21
            | (relative_pos * ZONES + shift / ZONE_SHIFTS).astype(np.uint64)
        )
        for shift in range(ZONE_SHIFTS)
    ]
    ngrams = [zoned_bigrams[n % ZONE_SHIFTS] for n in range(num_bigram_bands)]
    ngrams += [_mix_to_uint32(trigrams)] * num_trigram_bands
    multipliers = (
        _mix_to_uint32(np.arange(len(ngrams) * ROWS_PER_BAND, dtype=np.uint64)) | 1
    )
    hashes = np.arange(len(ngrams), dtype=np.uint64)[:, None].repeat(len(texts), axis=1)
    for row, multiplier in enumerate(multipliers):
        band = row // ROWS_PER_BAND
        hashes[band] = hashes[band] * _HASH_MULTIPLIER + np.minimum.reduceat(
            ngrams[band] * multiplier, starts
        )
    return hashes.T.view(np.int64)


def _mix_to_uint32(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 29 ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    return (values >> 32).astype(np.uint32)
