"""Active learning by uncertainty sampling: request labels for the least certain pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from papertwine.learning.classifier import (
    PairClassifier,
    build_candidate_features,
    classify,
    is_held_out,
    build_labelled_examples,
)
from papertwine.operators.cohorts import stand_ins
from papertwine.operators.evaluation import rate_each
from papertwine.operators.sides import split_sides, union_sides
from papertwine.runtime import materialize, run_concurrently, union_all
from papertwine.schema import PAIR_KEY, PAPER_FIELDS


def select_uncertain_pairs(
    pairs: DataFrame, model: PairClassifier, count: int
) -> DataFrame:
    """Return ``left_id, right_id, probability`` for the ``count`` id pairs scored nearest 0.5."""
    margin = F.abs(col("probability") - 0.5)
    return (
        classify(pairs, model).drop("predicted").orderBy(margin, *PAIR_KEY).limit(count)
    )


def run_active_learning(
    left: DataFrame,
    right: DataFrame,
    labels: DataFrame,
    steps: int = 4,
    batch_size: int = 40,
    held_out_share: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Alternate between training and querying labels, then select the next pairs to label.

    The classifier starts with no labels. In each of ``steps`` iterations, it selects
    ``batch_size`` pairs covered by ``labels``, without seeing their labels, and is retrained with
    them added. A final step selects from the n-gram candidates that are still unlabelled.

    Returns one row per selected pair: ``step``, the ids, the ``probability`` at selection time,
    whether a label was available (``answered``), and the ``held_out_f1`` of the model that
    selected it. Held-out pairs are never queried.
    """
    join_keys = list(PAIR_KEY)

    def build_distinct_candidates() -> DataFrame:
        # Deduplicate first: labelling one copy of a paper is as informative as labelling all.
        papers = stand_ins(union_sides(left, right), PAPER_FIELDS)
        return build_candidate_features(*split_sides(papers))

    examples, candidates = run_concurrently(
        lambda: build_labelled_examples(left, right, labels), build_distinct_candidates
    )
    held_out = is_held_out(held_out_share, seed)
    training_pool = examples.filter(~held_out)
    models = [PairClassifier.train(training_pool.limit(0))]
    batches = []
    remaining_pool = training_pool
    for step in range(1, steps + 1):
        batch = select_uncertain_pairs(remaining_pool, models[-1], batch_size)
        batches.append(materialize(batch.withColumn("step", lit(step))))
        queried_pairs = broadcast(union_all(batches).select(join_keys))
        models.append(
            PairClassifier.train(
                training_pool.join(queried_pairs, join_keys, "left_semi")
            )
        )
        remaining_pool = training_pool.join(queried_pairs, join_keys, "left_anti")
    unlabelled_pairs = candidates.join(examples, join_keys, "left_anti")
    batch = select_uncertain_pairs(unlabelled_pairs, models[-1], batch_size)
    batches.append(batch.withColumn("step", lit(steps + 1)))

    predictions = [
        ({"step": n}, model.probability() >= 0.5) for n, model in enumerate(models, 1)
    ]
    learning_curve = rate_each(examples.filter(held_out), col("is_match"), predictions)
    return (
        union_all(batches)
        .join(learning_curve, "step")
        .selectExpr(
            "step",
            *join_keys,
            "probability",
            f"step <= {steps} answered",
            "f1 AS held_out_f1",
        )
    )
