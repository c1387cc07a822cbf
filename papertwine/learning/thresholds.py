"""Per-metric threshold tuning that maximizes F1 on labeled pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from papertwine.functions.numbers import exact_floor
from papertwine.operators.evaluation import with_scores
from papertwine.operators.ranking import top_n_per_group
from papertwine.operators.scoring import score_verdicts
from papertwine.runtime import create_local_df


def learn_thresholds(
    left: DataFrame,
    right: DataFrame,
    labels: DataFrame,
    metrics: Sequence[str],
    steps: int = 100,
) -> DataFrame:
    """Return ``metric, threshold, tp, fp, fn, f1`` for each metric's highest-F1 threshold.

    Candidates are the positive multiples of ``1 / steps``, and ties go to the higher threshold.
    Labeled pairs are aggregated into one score histogram per metric, so all thresholds can be
    evaluated from its cumulative sums.
    """
    binned_scores = (
        score_verdicts(labels, left, right, metrics)
        .unpivot("is_match", list(metrics), "metric", "score")
        .select("metric", exact_floor(col("score") * steps).alias("step"), "is_match")
    )
    grid = create_local_df(
        left.sparkSession,
        [(metric, step, None) for metric in metrics for step in range(steps + 1)],
        "metric STRING, step INT, is_match BOOLEAN",
    )
    histogram = (
        binned_scores.unionByName(grid)
        .groupBy("metric", "step")
        .agg(
            expr("count_if(is_match) AS same"),
            expr("count_if(NOT is_match) AS different"),
        )
    )
    metric_window = Window.partitionBy("metric")
    cumulative_window = metric_window.orderBy(desc("step"))
    threshold_stats = histogram.select(
        "metric",
        (col("step") / steps).alias("threshold"),
        F.sum("same").over(cumulative_window).alias("tp"),
        F.sum("different").over(cumulative_window).alias("fp"),
        (
            F.sum("same").over(metric_window) - F.sum("same").over(cumulative_window)
        ).alias("fn"),
    )
    threshold_stats = with_scores(threshold_stats.filter("threshold > 0"))
    best_thresholds = top_n_per_group(
        threshold_stats, ["metric"], [desc("f1"), desc("threshold")], 1
    )
    return best_thresholds.select("metric", "threshold", "tp", "fp", "fn", "f1")
