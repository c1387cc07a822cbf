"""Bit-parallel Levenshtein distance for pairs with no tight bound to allow early termination.

Spark's ``levenshtein`` fills the dynamic programming (DP) matrix one cell at a time. That is fast
within a narrow band, but several times slower than this algorithm (Myers, 1999) when most of the
matrix is needed. The longer string is split into 64-character *lanes*, and all lanes in an Arrow
batch are vectorized together. Each lane lags the previous one by a step, as it needs its carry.
"""

import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_ALL_ONES = ~np.uint64(0)

# Serialize this module with the UDF so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance in code points, treating null as an empty string."""

    @pandas_udf("int")
    def distance(left_texts: pd.Series, right_texts: pd.Series) -> pd.Series:
        return pd.Series(edit_distances(left_texts.fillna(""), right_texts.fillna("")))

    return distance(left, right)


def edit_distances(left_texts: Iterable[str], right_texts: Iterable[str]) -> np.ndarray:
    """Compute the Levenshtein distance for each pair of strings."""
    pairs = [
        (a, b) if len(a) >= len(b) else (b, a)
        for a, b in zip(left_texts, right_texts, strict=True)
    ]
    heights, widths = (
        np.array([len(pair[i]) for pair in pairs], np.int64) for i in range(2)
    )
    lane_counts = (heights + 63) // 64
    # Sort the longest-running pairs first so that the active lanes always form a prefix.
    order = np.argsort(-(widths + lane_counts), kind="stable")
    heights = heights[order]
    widths = widths[order]
    lane_counts = lane_counts[order]
    pair_idx = np.repeat(np.arange(len(pairs)), lane_counts)
    lane_idx = (
        np.arange(len(pair_idx)) - (np.cumsum(lane_counts) - lane_counts)[pair_idx]
    )

    pairs = [pairs[i] for i in order.tolist()]
    padded_texts = (text + " " * (-len(text) % 64) for text, _ in pairs)
    codes = _encode_code_points(
        "".join([*padded_texts, *(text for _, text in pairs), " "])
    )
    row_codes, col_codes = np.split(codes, [64 * len(pair_idx)])
    masks = _build_match_masks(row_codes, int(codes.max()))
    start = (np.cumsum(widths) - widths)[pair_idx]
    pos_bits, neg_bits = _compute_vertical_deltas(
        masks, col_codes, start, lane_idx, widths[pair_idx]
    )

    text_mask = _ALL_ONES >> np.maximum(
        64 * (lane_idx + 1) - heights[pair_idx], 0
    ).astype(np.uint64)
    delta = np.bitwise_count(pos_bits & text_mask).astype(int) - np.bitwise_count(
        neg_bits & text_mask
    )
    distances = np.empty(len(pairs), np.int32)
    distances[order] = widths + np.bincount(pair_idx, delta, len(pairs))
    return distances


def _encode_code_points(text: str) -> np.ndarray:
    """Encode code points as dense integers from 1, reserving 0 as a no-match sentinel."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    return np.cumsum(is_present, dtype=np.min_scalar_type(is_present.sum()))[
        code_points
    ]


def _build_match_masks(row_codes: np.ndarray, max_code: int) -> list[np.ndarray]:
    """Build one lookup table per hex digit, mapping (lane, value) to a bitmask of matching rows."""
    digits = (
        row_codes >> 4 * digit_idx & 15 for digit_idx in range(len(f"{max_code:x}"))
    )
    return [
        np.column_stack(
            [
                np.packbits(digit == value, bitorder="little").view("<u8")
                for value in range(16)
            ]
        ).ravel()
        for digit in digits
    ]


def _compute_vertical_deltas(
    masks: list,
    col_codes: np.ndarray,
    start: np.ndarray,
    lane_idx: np.ndarray,
    width: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-lane bit vectors of the +1 and -1 vertical deltas in the last DP column.

    Names follow Myers: ``p``/``m`` are +1/-1 deltas, and ``v``/``h`` are vertical/horizontal.
    """
    pv = np.full(len(start), _ALL_ONES)
    mv = np.zeros(len(start), np.uint64)
    final_pv, final_mv = pv.copy(), mv.copy()
    ph_carry, mh_carry = (np.zeros(len(start) + 1, np.uint64) for _ in range(2))
    is_first_lane = (lane_idx == 0).astype(np.uint64)
    has_prev_lane = is_first_lane ^ 1
    mask_offset = 16 * np.arange(len(start))
    col_offset = start - lane_idx
    end = lane_idx + width
    steps = np.arange(end.max(initial=0))
    max_lane_idx = lane_idx.max(initial=0)
    active_counts = len(end) - np.searchsorted(
        np.maximum.accumulate(end[::-1]), steps, side="right"
    )
    for step, n in enumerate(active_counts.tolist()):
        code = col_codes.take(col_offset[:n] + step, mode="clip")
        if step < max_lane_idx:
            code *= lane_idx[:n] <= step
        eq = masks[0].take(mask_offset[:n] + (code & 15))
        for digit_idx, digit_masks in enumerate(masks[1:], 1):
            eq &= digit_masks.take(mask_offset[:n] + (code >> 4 * digit_idx & 15))
        pv = pv[:n]
        mv = mv[:n]
        borrow = mh_carry[:n] & has_prev_lane[:n]
        xv = eq | mv
        eq |= borrow
        xh = ((eq & pv) + pv ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        shifted_ph = ph << 1 | ph_carry[:n] | is_first_lane[:n]
        pv = mh << 1 | borrow | ~(xv | shifted_ph)
        mv = shifted_ph & xv
        ph_carry[1 : n + 1], mh_carry[1 : n + 1] = ph >> 63, mh >> 63
        (finished,) = (end[:n] == step + 1).nonzero()
        final_pv[finished], final_mv[finished] = pv[finished], mv[finished]
    return final_pv, final_mv
