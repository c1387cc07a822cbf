"""Helpers for DataFrames that hold the left and right sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both sources, adding a leading ``side`` column that identifies each row's source."""
    return left.selectExpr("'left' AS side", "*").unionByName(
        right.selectExpr("'right' AS side", "*")
    )


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its left and right sources; the inverse of :func:`union_sides`."""
    return df.filter("side = 'left'").drop("side"), df.filter("side = 'right'").drop(
        "side"
    )


def is_left() -> Column:
    """Return a predicate that is true for rows from the left source."""
    return col("side") == "left"


def other_side() -> Column:
    """Return a column with the name of each row's opposite side."""
    return when(is_left(), "right").otherwise("left")


def prefix_columns(df: DataFrame, side: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns not in ``exclude`` with ``side``, e.g. ``left_title`` and ``left_id``."""
    names = (
        name if name in exclude else side_column_name(side, name) for name in df.columns
    )
    return df.toDF(*names)


def side_column_name(side: str, column: str) -> str:
    """Return ``column`` prefixed with ``side``; ``paper_id`` becomes ``<side>_id``."""
    return f"{side}_id" if column == "paper_id" else f"{side}_{column}"


def count_sides(suffix: str) -> tuple[Column, Column]:
    """Return per-side row count aggregates, named ``left_<suffix>`` and ``right_<suffix>``."""
    return (
        expr(f"count_if(side = 'left') AS left_{suffix}"),
        expr(f"count_if(side = 'right') AS right_{suffix}"),
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any of ``columns`` is missing from ``df``."""
    unknown = sorted(set(columns) - set(df.columns))
    if unknown:
        raise ValueError(f"unknown columns {unknown}; the input has {df.columns}")
