"""Exact top-k search over integer vectors within inner-product score windows.

The root of a :mod:`~papertwine.llm.gnat` tree partitions the data across the cluster: each row is
assigned to the *cell* of its nearest root split point, and an anchor is routed only to cells whose
distance ranges intersect one of its annuli. Each cell is hash-partitioned by id into *shards* of
bounded size, so duplicate vectors cannot cause task skew. Each shard builds its own subtree and
streams its anchors through the search.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from papertwine.llm import arrays, gnat
from papertwine.llm.batches import group_sorted_batches
from papertwine.llm.texts import (
    arrow_schema,
    limit_arrow_batch_size,
    to_list_array,
    to_record_batch,
)
from papertwine.operators.ranking import top_n_per_group
from papertwine.runtime import spread, materialize_iteration

# Average number of vector components per shard (32 MB as doubles).
SHARD_VALUES = 1 << 22
LEAF_ROWS = 512
# Each search round multiplies the total number of shards searched by this factor.
WAVE_GROWTH = 16
WINDOW_KEY = ["anchor_id", "window_id"]

_HITS_SCHEMA = "anchor_id BIGINT, window_id BIGINT, vec_id BIGINT, score BIGINT"
_WINDOWS_PER_BATCH = 4096


class VectorIndex:
    """An index over ``vectors``, a materialized DataFrame of integer ``vec_id, label, vector``.

    Ids must be unique and all values non-null. Every row is indexed; sampling (48 rows) is used
    only to choose the root's split points.
    """

    def __init__(
        self,
        vectors: DataFrame,
        shard_values: int = SHARD_VALUES,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        limit_arrow_batch_size()
        self._sphere = _compute_bounding_sphere(vectors)
        self._leaf_rows = leaf_rows
        splits = _choose_root_splits(vectors, self._sphere)
        self._rows = materialize_iteration(
            vectors.select("vec_id", "label", "vector")
            .withColumn("away", _make_distance_udf(splits, self._sphere)("vector"))
            .withColumn("cell", expr("int(array_position(away, array_min(away))) - 1"))
        )
        self._root, cell_sizes = _compute_cell_stats(self._rows, splits)
        self._shards = (
            np.ceil(cell_sizes * (self._sphere.dims + 1) / shard_values)
            .astype(int)
            .tolist()
        )

    def search(
        self, anchors: DataFrame, windows: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows per window as ``anchor_id, window_id, vec_id, score, place``.

        ``anchors`` are indexed rows, and ``windows`` holds a few ``anchor_id, window_id, low, high``
        rows for each. Results are ranked by descending score, then ascending id, and exclude the
        anchor itself. They share the anchor's label if ``same_label`` is set, and differ otherwise.

        Shards are searched in rounds of increasing size. Each round's results tighten the windows'
        lower bounds for the next, so the number of shuffled hits does not grow with the shard count.
        """
        search_fn = _make_search_fn(self._sphere, self._leaf_rows, k, same_label)
        top_hits, shards_searched = None, 0
        while shards_searched < max(*self._shards, 1):
            shard_range = range(shards_searched, max(1, shards_searched * WAVE_GROWTH))
            probes = self.routes(anchors, _tighten_lower_bounds(windows, top_hits, k))
            hits = self._by_shard(probes, shard_range).mapInArrow(
                search_fn, _HITS_SCHEMA
            )
            if top_hits is not None:
                hits = hits.unionByName(top_hits.drop("place"))
            top_hits = materialize_iteration(
                top_n_per_group(hits, WINDOW_KEY, [desc("score"), "vec_id"], k)
            )
            shards_searched = shard_range.stop
        return top_hits

    def routes(self, anchors: DataFrame, windows: DataFrame) -> DataFrame:
        """Return a row per anchor and ``cell`` that may hold a score within one of its ``windows``."""
        anchor_windows = windows.filter("low <= high").groupBy(
            col("anchor_id").alias("vec_id")
        )
        anchor_windows = anchor_windows.agg(
            collect_list(struct("window_id", "low", "high")).alias("windows")
        )
        probes = anchors.select("vec_id", "label", "vector").join(
            anchor_windows, "vec_id"
        )
        cells = _make_candidate_cells_udf(self._root, self._sphere)(
            struct(*probes.columns)
        )
        return probes.withColumn("cell", explode_outer(cells)).filter(
            "cell IS NOT NULL"
        )

    def _by_shard(self, probes: DataFrame, shard_range: range) -> DataFrame:
        """Co-partition each shard in ``shard_range`` with its cell's probes, indexed rows first."""
        num_shards = lit(self._shards)[col("cell")].cast("long")
        rows = self._rows.drop("away").withColumn(
            "shard", pmod(xxhash64("vec_id"), num_shards)
        )
        shard_ids = sequence(
            lit(shard_range.start).cast("long"),
            least(num_shards, lit(shard_range.stop)) - 1,
        )
        probes = probes.filter(num_shards > shard_range.start).withColumn(
            "shard", explode(shard_ids)
        )
        combined = (
            rows.filter(col("shard").between(shard_range.start, shard_range.stop - 1))
            .unionByName(probes, allowMissingColumns=True)
            .withColumn("is_probe", col("windows").isNotNull())
        )
        return spread(combined, "cell", "shard").sortWithinPartitions(
            "cell", "shard", "is_probe"
        )


def _compute_bounding_sphere(vectors: DataFrame) -> gnat.Sphere:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    dims, squared_norm = vectors.agg(F.max(size("vector")), F.max(squared_norm)).first()
    if (squared_norm or 0) >= gnat.SCORE_LIMIT:
        raise ValueError(
            "the scores of these vectors do not fit 64 bits; use a smaller scale"
        )
    return gnat.Sphere(dims or 0, squared_norm or 0.0)


def _choose_root_splits(vectors: DataFrame, sphere: gnat.Sphere) -> np.ndarray:
    sample_df = vectors.orderBy(xxhash64("vec_id")).limit(
        gnat.OVERSAMPLING * gnat.FAN_OUT
    )
    sample = [row.vector for row in sample_df.select("vector").collect()] or [[]]
    points = sphere.points(pa.array(sample, pa.list_(pa.int64())))
    return points[gnat.choose_split_points(points, gnat.FAN_OUT)]


def _compute_cell_stats(
    rows: DataFrame, splits: np.ndarray
) -> tuple[gnat.Node, np.ndarray]:
    """Return the root node and row count per cell. An empty cell's ranges intersect no annulus."""
    distances = rows.select("cell", posexplode("away").alias("split", "away"))
    ranges = distances.groupBy("split", "cell").agg(
        F.min("away"), F.max("away"), count("*")
    )
    min_dist = np.full((len(splits), len(splits)), np.inf)
    max_dist = -min_dist
    cell_sizes = np.zeros(len(splits), np.int64)
    for split, cell, *stats in ranges.collect():
        min_dist[split, cell], max_dist[split, cell], cell_sizes[cell] = stats
    return gnat.Node(splits, min_dist, max_dist, []), cell_sizes


def _tighten_lower_bounds(
    windows: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return windows
    kth_scores = top_hits.filter(col("place") == k).select(*WINDOW_KEY, "score")
    return windows.join(kth_scores, WINDOW_KEY, "left").withColumn(
        "low", greatest("low", "score")
    )


def _make_distance_udf(
    splits: np.ndarray, sphere: gnat.Sphere
) -> Callable[[str], Column]:
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = gnat.pairwise_distances(sphere.points(vectors), splits)
        return to_list_array(
            distances.ravel(), np.arange(len(distances) + 1) * len(splits)
        )

    return arrow_udf(compute_distances, "array<double>")


def _make_candidate_cells_udf(
    root: gnat.Node, sphere: gnat.Sphere
) -> Callable[[Column], Column]:
    def find_candidate_cells(probes: pa.Array) -> pa.Array:
        windows, _ = _build_score_windows(
            pa.RecordBatch.from_struct_array(probes), sphere
        )
        inner, outer = sphere.annuli(windows.squares(), windows.low, windows.high)
        min_dist, max_dist = (
            bound[windows.owner] for bound in root.reach(windows.queries)
        )
        intersects = np.zeros((len(probes), len(root.splits)), bool)
        np.logical_or.at(
            intersects,
            windows.owner,
            (min_dist <= outer[:, None]) & (max_dist >= inner[:, None]),
        )
        return to_list_array(
            intersects.nonzero()[1].astype(np.int32),
            arrays.lengths_to_offsets(intersects.sum(axis=1)),
        )

    return arrow_udf(find_candidate_cells, "array<int>")


def _build_score_windows(
    probes: pa.RecordBatch, sphere: gnat.Sphere
) -> tuple[gnat.ScoreWindows, np.ndarray]:
    window_ids, low, high = (
        field.to_numpy() for field in probes["windows"].flatten().flatten()
    )
    probe_indices = arrays.segment_ids(
        arrays.lengths_to_offsets(probes["windows"].value_lengths().to_numpy())
    )
    ids = probes["vec_id"].to_numpy()
    labels = probes["label"].to_numpy()
    return (
        gnat.ScoreWindows(
            ids, labels, sphere.queries(probes["vector"]), probe_indices, low, high
        ),
        window_ids,
    )


def _make_search_fn(
    sphere: gnat.Sphere, leaf_rows: int, k: int, same_label: bool
) -> Callable:
    schema = arrow_schema(_HITS_SCHEMA)

    def search_tree(tree: gnat.Tree, probes: pa.RecordBatch) -> pa.RecordBatch:
        windows, window_ids = _build_score_windows(probes, sphere)
        results = gnat.TopKSearch(tree, windows, k, same_label)
        is_hit = results.scores != gnat.NO_SCORE
        window_indices, _ = is_hit.nonzero()
        key = windows.ids[windows.owner[window_indices]], window_ids[window_indices]
        return to_record_batch(
            [*key, results.ids[is_hit], results.scores[is_hit]], schema
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = tree_shard = None
        for (*shard, is_probe), group_batches in group_sorted_batches(
            batches, "cell", "shard", "is_probe"
        ):
            if not is_probe:
                columns = (
                    (b["vec_id"], b["label"], sphere.points(b["vector"]))
                    for b in group_batches
                )
                ids, labels, points = map(np.concatenate, zip(*columns, strict=True))
                tree = gnat.Tree(sphere, ids, labels, points, leaf_rows)
                tree_shard = shard
            elif shard == tree_shard:
                for batch in group_batches:
                    window_counts = batch["windows"].value_lengths().to_numpy()
                    for start, end in arrays.batches_by_cost(
                        window_counts, _WINDOWS_PER_BATCH
                    ):
                        yield search_tree(tree, batch[start:end])

    return search_partition
