"""Skew-aware equi-joins that distribute hot keys across the cluster.

Adaptive query execution (AQE) splits a join partition when its *input* is large, which is enough
for a many-to-one :func:`lookup_join`. In a many-to-many join, however, a key with 50,000 rows on
each side is a tiny input that still produces billions of pairs. :func:`tiled_join` salts such keys
over a grid: each left row is assigned to one grid row and each right row to one grid column, so
every pair is joined in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    xxhash64,
)

from papertwine.runtime import (
    FORCE_SKEW_JOINS,
    broadcast_if_small,
    has_rows,
    materialize,
    set_conf_if_unset,
    get_parallelism,
    union_all,
    get_partition_count,
)

# A key is hot if it has more than this many rows on either side.
TILE_ROWS = 256
TILES_PER_TASK = 8


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` that was aggregated by the join key.

    AQE splits a skewed join only if both sides come directly from a shuffle. Spark would reuse the
    aggregate's partitioning instead, so the lookup table is rebalanced first. AQE also skips a join
    whose partitioning the next operator could reuse, unless ``FORCE_SKEW_JOINS`` is enabled.
    """
    set_conf_if_unset(rows.sparkSession, FORCE_SKEW_JOINS, "true")
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def count_rows_per_key(
    df: DataFrame, on: Sequence[str], left: Column, right: Column
) -> DataFrame:
    """Count each side's rows per join key, using the aggregates ``left`` and ``right``."""
    return df.groupBy(_hash_join_key(on).alias("key")).agg(
        left.alias("left"), right.alias("right")
    )


def plan_tiles(*key_counts: DataFrame) -> DataFrame | None:
    """Choose a grid for each hot key in ``key_counts``; return ``None`` if no key is hot.

    The counts may be estimates: they affect only partitioning, never the join result.
    """
    max_tiles = TILES_PER_TASK * get_parallelism(key_counts[0].sparkSession)
    hot_keys = union_all(key_counts).filter(greatest("left", "right") > TILE_ROWS)
    grids = hot_keys.select("key", *grid_shape(col("left"), col("right"), max_tiles))
    grids = materialize(grids.toDF("_hot_key", "_rows", "_columns"))
    return broadcast_if_small(grids) if has_rows(grids) else None


def grid_shape(left_rows: Column, right_rows: Column, max_tiles: int) -> list[Column]:
    """Return the row and column counts of a grid of square tiles, capped at about ``max_tiles``."""
    tile_size = greatest(
        lit(TILE_ROWS),
        sqrt(left_rows.cast("double") * right_rows / max_tiles),
        greatest(left_rows, right_rows) / max_tiles,
    )
    return [
        greatest(ceil(rows / tile_size), lit(1)) for rows in (left_rows, right_rows)
    ]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    grids: DataFrame | None,
    rows_repeat: bool = True,
    rows: int = 0,
) -> DataFrame:
    """Inner-join ``left`` and ``right``, splitting the hot keys in ``grids`` into tiles.

    Pass ``rows_repeat=False`` to skip a sort when no hot key is dominated by duplicate rows.
    ``rows``, the larger side's estimated row count, scales the partition count so sorts don't spill.
    """
    num_partitions = get_partition_count(left.sparkSession, rows)
    if grids is None:
        if num_partitions > get_parallelism(left.sparkSession):
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, list(on))
    keys = ["_tile", *on]
    left = _salt_and_replicate(
        left, on, grids, rows_repeat, dealt="_row", repeated="_column"
    )
    right = _salt_and_replicate(
        right, on, grids, rows_repeat, dealt="_column", repeated="_row"
    )
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.hint("merge").join(right, keys).drop("_tile")


def _hash_join_key(on: Sequence[str]) -> Column:
    """Hash the join key, including its column names so that several joins can share a tile plan."""
    return xxhash64(lit(",".join(on)), *on)


def _salt_and_replicate(
    df: DataFrame,
    on: Sequence[str],
    grids: DataFrame,
    rows_repeat: bool,
    dealt: str,
    repeated: str,
) -> DataFrame:
    """Salt rows along the ``dealt`` axis of their key's grid and replicate along ``repeated``."""
    columns = df.columns
    salt = xxhash64(*columns)
    if rows_repeat:
        # Row positions distinguish duplicate rows, which a content hash cannot. Sorting first
        # makes them deterministic, so a retried task assigns rows to the same tiles.
        df = df.sortWithinPartitions(salt, *columns)
        salt = xxhash64(monotonically_increasing_id())
    return (
        df.withColumn("_lot", salt)
        .join(grids, _hash_join_key(on) == col("_hot_key"), "left")
        .selectExpr(
            "*",
            f"pmod(_lot, coalesce({dealt}s, 1)) AS {dealt}",
            f"explode(sequence(0L, coalesce({repeated}s, 1) - 1L)) AS {repeated}",
        )
        .select(
            *columns, xxhash64(_hash_join_key(on), "_row", "_column").alias("_tile")
        )
    )
