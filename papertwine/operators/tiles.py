"""Partition the blocks of a search into tiles that a single task can search in memory.

A text has tens to thousands of signatures, and its comparisons grow with the size of its block.
Both are far larger than the text itself, so the texts are shuffled instead. Each block is split
into a grid: each build-side (``held``) text goes to one grid row and each stream-side text to one
grid column, so every pair is co-located in exactly one tile. A tile is a partition, so joins and
counts keyed by it need no further shuffle. Small blocks share a tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from papertwine.metrics.base import InMemoryJoinSpec
from papertwine.runtime import create_local_df

TILE = "_search_tile"
# Blocks are hashed into this many buckets, which bounds the plan size for any number of blocks.
BUCKETS = 1 << 14
# Per-tile memory budgets for build-side texts with their signatures, and for stream-side texts.
BUILD_SIDE_BYTES = 128 << 20
STREAM_SIDE_BYTES = 64 << 20
# Cap on the number of tiles created because of comparison volume alone.
MAX_TILES = 1 << 14
TILES_PER_CORE = 2
# Approximate shuffle size of a signature with its id and sketch.
SHUFFLED_SIGNATURE_BYTES = 25


class SideLoad(NamedTuple):
    """Size statistics for one side of a bucket."""

    texts: int
    signatures: int
    text_bytes: int


class BucketLoad(NamedTuple):
    """A bucket's workload. Estimates are safe: they affect partitioning, never the results.

    ``passing`` is the fraction of comparisons (``meetings``) that yield a candidate to be counted.
    """

    bucket: int
    held: SideLoad
    streamed: SideLoad
    meetings: int
    passing: float = 1.0

    @property
    def signatures(self) -> int:
        """The total number of signatures on both sides."""
        return self.held.signatures + self.streamed.signatures


class Tiling(NamedTuple):
    """Each bucket's grid dimensions and first tile id, and the total tile ``count``."""

    grids: DataFrame
    count: int

    def deal(
        self, texts: DataFrame, on: Sequence[str], is_build_side: bool
    ) -> DataFrame:
        """Replicate each text to every :data:`TILE` in its grid row or column."""
        hash_axis, replica_axis = (
            ("_row", "_column") if is_build_side else ("_column", "_row")
        )
        assigned = texts.join(
            broadcast(self.grids), bucket_of(on) == col("_bucket")
        ).selectExpr(
            "*",
            f"int(pmod(xxhash64('{hash_axis}', text_id), {hash_axis}s)) AS {hash_axis}",
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
        )
        tile = expr("coalesce(_first + _row * _columns + _column, 0)").alias(TILE)
        return assigned.select(*texts.columns, tile)

    def gather(self, dealt: DataFrame) -> DataFrame:
        """Repartition ``dealt`` into one partition per tile."""
        return dealt.repartitionById(self.count, TILE)

    def gather_whole(self, dealt: DataFrame) -> DataFrame:
        """Run :meth:`gather` on packed rows, so that different projections reuse one shuffle."""
        packed = array(struct(*dealt.drop(TILE).columns)).alias("packed")
        return self.gather(dealt.select(TILE, packed)).select(inline("packed"), TILE)


def bucket_of(on: Sequence[str]) -> Column:
    """Return the hash bucket for the blocking key columns ``on``."""
    return pmod(xxhash64(lit(0), *on), lit(BUCKETS))


def plan_tiling(
    spark: SparkSession, loads: Sequence[BucketLoad], holding: InMemoryJoinSpec
) -> Tiling | None:
    """Plan tiles for ``loads``, or return ``None`` if replication would cost more than it saves."""
    loads = sorted(load for load in loads if load.held.texts and load.streamed.texts)
    signatures = sum(load.signatures for load in loads)
    comparisons = sum(load.meetings for load in loads)
    candidates = sum(load.meetings * load.passing for load in loads)
    min_tiles = TILES_PER_CORE * spark.sparkContext.defaultParallelism
    max_tile_work = max((signatures + comparisons) / min_tiles, 1)
    max_tile_candidates = max(holding.meetings, candidates / MAX_TILES)

    grids, tile_count, replicated_bytes = [], 0, 0
    shared_tile, free_capacity = 0, 0.0
    for load in loads:
        build, stream = load.held, load.streamed
        min_rows = (
            build.text_bytes + build.signatures * holding.signature_bytes
        ) / BUILD_SIDE_BYTES
        min_columns = stream.text_bytes / STREAM_SIDE_BYTES
        work = load.signatures + load.meetings
        target_tiles = max(
            work / max_tile_work, load.meetings * load.passing / max_tile_candidates
        )
        if (required_capacity := max(min_rows, min_columns, target_tiles)) <= 1:
            if required_capacity >= free_capacity:
                shared_tile = tile_count
                free_capacity = 1.0
                tile_count = tile_count + 1
            grids.append((load.bucket, shared_tile, 1, 1))
            free_capacity -= required_capacity
        else:
            rows, columns = _choose_grid(load, min_rows, min_columns, target_tiles)
            grids.append((load.bucket, tile_count, rows, columns))
            tile_count += rows * columns
            replicated_bytes += build.text_bytes * (columns - 1) + stream.text_bytes * (
                rows - 1
            )
    signature_bytes = SHUFFLED_SIGNATURE_BYTES + holding.sketch_bytes
    saved_bytes = signatures * signature_bytes + candidates * holding.meeting_bytes
    if not grids or replicated_bytes > saved_bytes:
        return None
    schema = "_bucket BIGINT, _first INT, _rows INT, _columns INT"
    return Tiling(create_local_df(spark, grids, schema), tile_count)


def _choose_grid(
    load: BucketLoad, min_rows: float, min_columns: float, target_tiles: float
) -> tuple[int, int]:
    """Size a grid for ``target_tiles``, splitting the side with more signatures per tile."""
    build, stream = load.held, load.streamed
    rows = min(math.ceil(min_rows), build.texts)
    columns = min(math.ceil(min_columns), stream.texts)
    while rows * columns < min(target_tiles, build.texts * stream.texts):
        is_build_larger = build.signatures / rows > stream.signatures / columns
        if columns == stream.texts or (is_build_larger and rows < build.texts):
            rows += 1
        else:
            columns += 1
    return rows, columns
