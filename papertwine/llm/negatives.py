"""Hard negative mining for contrastive training.

The top-scoring rows with a different label are often mislabelled positives, while distant rows
provide no training signal. Negatives are therefore selected from a score window below each
positive's score. Both searches are exact and use :class:`~papertwine.llm.vector_index.VectorIndex`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, forall, struct, transform

from papertwine.llm.gnat import SCORE_LIMIT
from papertwine.llm.vector_index import LEAF_ROWS, SHARD_VALUES, WINDOW_KEY, VectorIndex
from papertwine.runtime import materialize_iteration


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for mining (anchor, positive, negative) triplets.

    Attributes:
        positives: number of top-scoring same-label rows per anchor, excluding the anchor itself.
        negatives: number of negatives per anchor-positive pair.
        low_percent, high_percent: inclusive negative score bounds, in percent of the positive score.
        scale: quantization factor. ``x`` becomes ``floor(scale * x)``, so scores are exact integers.
        shard_values, leaf_rows: index shard and leaf sizes. These do not affect the results.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    shard_values: int = SHARD_VALUES
    leaf_rows: int = LEAF_ROWS

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.shard_values,
                self.leaf_rows,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "the window must lie between 0 and 100 percent, low end first"
            )


DEFAULT_CONFIG = MiningConfig()


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Mine positives and hard negatives for each anchor.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``, and the ``is_anchor`` predicate selects anchors.
    Candidates are ranked by descending inner product with the anchor, then by ascending id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the smallest (label, vector). Shorter and empty vectors
    are zero-padded, and other columns are ignored. A pair with no candidates in its score window
    produces no rows, and empty input gives empty output. Vectors whose scores would overflow
    64 bits are rejected.

    The index prunes most rows when vectors are clustered. For uniformly distributed
    high-dimensional vectors, the cost degrades to O(anchors * rows).
    """
    vectors = materialize_iteration(
        _quantize_embeddings(embeddings, is_anchor, config.scale)
    )
    index = VectorIndex(vectors, config.shard_values, config.leaf_rows)
    anchors = vectors.filter("is_anchor")
    unbounded_windows = anchors.selectExpr(
        "vec_id AS anchor_id",
        "0L AS window_id",
        f"{-SCORE_LIMIT} AS low",
        f"{SCORE_LIMIT} AS high",
    )
    positives = index.search(
        anchors, unbounded_windows, config.positives, same_label=True
    )
    one_percent = col("score").cast("decimal(19, 0)") / 100
    score_windows = positives.select(
        "anchor_id",
        col("vec_id").alias("window_id"),
        col("score").alias("positive_score"),
        ceil(one_percent * config.low_percent).cast("long").alias("low"),
        floor(one_percent * config.high_percent).cast("long").alias("high"),
    )
    negatives = index.search(anchors, score_windows, config.negatives, same_label=False)
    return negatives.join(score_windows, WINDOW_KEY).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Filter, quantize and deduplicate embeddings into ``vec_id, label, vector, is_anchor``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vector = transform("embedding", lambda value: floor(value.cast("double") * scale))
    row = struct(
        col("label").cast("long").alias("label"),
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return (
        embeddings.filter(
            col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
        )
        .select(col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )
