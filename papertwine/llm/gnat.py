"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range search.

An extra coordinate lifts all indexed vectors onto a sphere, where the distance from a query falls
as the inner product rises. A score window then maps to an *annulus* around the query. Each node
stores several split points, a subtree for the vectors nearest to each, and the range of distances
from each split point to each subtree. By the triangle inequality these ranges bound the distances
from a query, so subtrees outside the annulus are pruned. Leaves compute integer scores.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 16
# Number of candidate vectors sampled per split point.
OVERSAMPLING = 3
# Exclusive upper bound on squared norms, and therefore on all scores.
SCORE_LIMIT = 1 << 62
NO_SCORE = -SCORE_LIMIT - 1


class Sphere(NamedTuple):
    """Embeds vectors with up to ``dims`` components and a squared norm of up to ``square``."""

    dims: int
    square: float

    @property
    def slack(self) -> float:
        """Distance tolerance, well above any floating-point rounding error."""
        return 1e-5 * (self.square + 1) ** 0.5

    def queries(self, vectors: pa.ListArray) -> np.ndarray:
        """Return a zero-padded matrix with one row per vector."""
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), self.dims + 1))
        rows[np.arange(self.dims + 1) < lengths[:, None]] = vectors.flatten().to_numpy()
        return rows

    def points(self, vectors: pa.ListArray) -> np.ndarray:
        """Like :meth:`queries`, but set the last coordinate to lift each row onto the sphere."""
        rows = self.queries(vectors)
        rows[:, -1] = _root(self.square - _squares(rows))
        return rows

    def annuli(self, sq_norms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """Convert score windows to inner and outer radii, given the queries' squared norms."""
        inner, outer = (
            _root(sq_norms + self.square - 2.0 * score) for score in (high, low)
        )
        return inner - self.slack, outer + self.slack

    def scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute all inner products exactly, using faster doubles when they lose no precision."""
        if self.square < 2.0**52:
            return (queries @ points.T).astype(np.int64)
        return queries.astype(np.int64) @ points.astype(np.int64).T


class Node(NamedTuple):
    """``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split i to subtree j."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each subtree."""
        distances = pairwise_distances(queries, self.splits)[:, :, None]
        min_dist = np.maximum(self.nearest - distances, distances - self.farthest).max(
            axis=1
        )
        return min_dist, (distances + self.farthest).min(axis=1)


# A leaf is an array of row indices.
Subtree = Node | np.ndarray


class ScoreWindows(NamedTuple):
    """Score ranges from ``low`` to ``high``; ``owner`` is the index of each window's anchor."""

    ids: np.ndarray
    labels: np.ndarray
    queries: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def squares(self) -> np.ndarray:
        """Return the squared norm of each window's query."""
        return _squares(self.queries)[self.owner]


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every row of ``left`` to every row of ``right``."""
    return _root(_squares(left)[:, None] + _squares(right) - 2 * (left @ right.T))


def choose_split_points(sample: np.ndarray, num_splits: int) -> np.ndarray:
    """Select up to ``num_splits`` row indices of ``sample`` by farthest-first traversal."""
    distances = pairwise_distances(sample, sample)
    chosen = [0]
    while len(chosen) < min(num_splits, len(sample)):
        min_dist = distances[chosen].min(axis=0)
        min_dist[chosen] = -1
        chosen.append(int(min_dist.argmax()))
    return np.array(chosen)


class Tree:
    """A GNAT index over one shard of labelled ``points``."""

    def __init__(
        self,
        sphere: Sphere,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf_rows: int,
    ) -> None:
        self.sphere = sphere
        self.ids = ids
        self.labels = labels
        self.points = points
        self.root = self._grow(np.arange(len(ids)), leaf_rows, np.random.default_rng(0))

    def _grow(
        self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator
    ) -> Subtree:
        if len(rows) <= leaf_rows:
            return rows
        num_splits = min(FAN_OUT, 2 * len(rows) // leaf_rows, len(rows))
        sample = rng.permutation(len(rows))[: OVERSAMPLING * num_splits]
        splits = sample[choose_split_points(self.points[rows[sample]], num_splits)]
        distances = pairwise_distances(self.points[rows], self.points[rows[splits]])
        # Break ties randomly to spread duplicate vectors across several subtrees.
        assignments = (
            distances + self.sphere.slack * rng.random(distances.shape)
        ).argmin(axis=1)
        assignments[splits] = np.arange(num_splits)
        masks = [assignments == i for i in range(num_splits)]
        return Node(
            self.points[rows[splits]],
            np.column_stack([distances[mask].min(axis=0) for mask in masks]),
            np.column_stack([distances[mask].max(axis=0) for mask in masks]),
            [self._grow(rows[mask], leaf_rows, rng) for mask in masks],
        )


class TopKSearch:
    """Finds the top ``k`` rows for each of a batch of score windows, traversing the tree jointly.

    ``scores`` and ``ids`` hold the results by descending score, then ascending id. Once a window
    has ``k`` rows, its lower bound rises to the k-th score, which narrows its annulus. ``scored``
    counts the inner products computed at the leaves.
    """

    def __init__(
        self, tree: Tree, windows: ScoreWindows, k: int, same_label: bool
    ) -> None:
        self._tree = tree
        self._windows = windows
        self._same_label = same_label
        self._squares = windows.squares()
        self._low = windows.low.copy()
        self.scores = np.full((len(windows.owner), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0
        self._visit(tree.root, np.arange(len(windows.owner)), nearest_first=True)

    def _visit(self, node: Subtree, active: np.ndarray, nearest_first: bool) -> None:
        if not isinstance(node, Node):
            self._score(node, active)
            return
        anchors, inverse = np.unique(self._windows.owner[active], return_inverse=True)
        queries = self._windows.queries[anchors]
        min_dist, max_dist = (bound[inverse] for bound in node.reach(queries))
        # Follow the nearest split points down to a leaf first, to narrow each window early.
        nearest = (
            pairwise_distances(queries, node.splits).argmin(axis=1)[inverse]
            if nearest_first
            else -1
        )
        for is_nearest in (True, False) if nearest_first else (False,):
            for i, subtree in enumerate(node.subtrees):
                inner, outer = self._tree.sphere.annuli(
                    self._squares[active], self._low[active], self._windows.high[active]
                )
                overlaps = (min_dist[:, i] <= outer) & (max_dist[:, i] >= inner)
                subtree_active = active[overlaps & ((nearest == i) == is_nearest)]
                if len(subtree_active):
                    self._visit(subtree, subtree_active, is_nearest)

    def _score(self, rows: np.ndarray, active: np.ndarray) -> None:
        tree, windows = self._tree, self._windows
        anchors, inverse = np.unique(windows.owner[active], return_inverse=True)
        scores = tree.sphere.scores(windows.queries[anchors], tree.points[rows])
        self.scored += scores.size
        is_candidate = (
            windows.labels[anchors, None] == tree.labels[rows]
        ) == self._same_label
        is_candidate &= windows.ids[anchors, None] != tree.ids[rows]
        scores = np.where(is_candidate, scores, NO_SCORE)[inverse]
        in_window = (scores >= self._low[active, None]) & (
            scores <= windows.high[active, None]
        )
        window, row = np.divmod(np.flatnonzero(in_window), len(rows))
        self._keep_best(active[window], scores[window, row], tree.ids[rows[row]])

    def _keep_best(
        self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(windows)
        k = self.scores.shape[1]
        windows = np.concatenate([updated.repeat(k), windows])
        scores = np.concatenate([self.scores[updated].ravel(), scores])
        ids = np.concatenate([self.ids[updated].ravel(), ids])
        order = np.lexsort((ids, -scores, windows))
        top_k = order[np.searchsorted(windows[order], updated)[:, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self._low[updated] = np.maximum(self._low[updated], self.scores[updated, -1])


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares, 0))
