"""Safe arithmetic for counts and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Scores are ratios of small integers. Adding this before flooring compensates for floating-point
# error, and is far smaller than the gap to the next such ratio.
EPSILON = 1e-9
# Maximum amount by which a computed score can fall below its exact value.
ROUNDING_TOLERANCE = 1e-12


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_floor(value: Column) -> Column:
    """Round down, compensating for floating-point error so that ``(1 - 0.9) * 10`` gives 1."""
    return floor(value + EPSILON).cast("int")


def meets_threshold(score: Column, threshold: float) -> Column:
    """Check ``score >= threshold`` with a tolerance for floating-point error."""
    return score >= threshold - ROUNDING_TOLERANCE


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
