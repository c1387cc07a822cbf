"""Jobs that fit a model on the catalogs and save it to a caller-specified folder."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from papertwine.learning import classifier
from papertwine.learning.field_weights import (
    FIELDS,
    FieldWeights,
    count_agreement_patterns,
)
from papertwine.operators.matching import EDIT_RULE
from papertwine.operators.sides import union_sides
from papertwine.operators.tfidf import TfidfModel
from papertwine.plans.result import JobResult, finish_job
from papertwine.runtime import materialize, create_local_df, run_concurrently
from papertwine.schema import PAIR_KEY
from papertwine.sources.store import Table


def store_tfidf_model(left: DataFrame, right: DataFrame, output: str) -> JobResult:
    """Fit and save a model of both catalogs' distinct texts. Load it with ``TfidfModel.load``."""
    table = Table(left.sparkSession, output)
    TfidfModel.fit(union_sides(left, right).select(EDIT_RULE.text())).save(table)
    vocabulary = TfidfModel.load(table).vocabulary
    return finish_job(
        "store_tfidf_model", vocabulary, terms=vocabulary.count(), output=output
    )


def store_field_weights(left: DataFrame, right: DataFrame, output: str) -> JobResult:
    """Fit and save the field agreement weights, and return each pattern's match probability."""
    spark = left.sparkSession
    counts = count_agreement_patterns(left, right)
    weights = FieldWeights.fit(counts)
    Table(spark, output).replace(weights.to_frame(spark).coalesce(1))
    rows = [
        (*pattern, n, weights.match_probability(pattern))
        for pattern, n in counts.items()
    ]
    agreement_schema = ", ".join(f"{field}_agrees BOOLEAN" for field in FIELDS)
    patterns = create_local_df(
        spark, rows, f"{agreement_schema}, pairs BIGINT, match_probability DOUBLE"
    )
    return finish_job("store_field_weights", patterns, **asdict(weights), output=output)


def cross_validate_classifier(
    left: DataFrame, right: DataFrame, labels: DataFrame
) -> JobResult:
    """Return an out-of-fold prediction for each label, from a model not trained on its pair.

    The job statistics report precision, recall and F1 under ``model`` and ``plain_rule``.
    """
    predictions = classifier.cross_validate(
        classifier.build_labelled_examples(left, right, labels)
    )
    scores = classifier.evaluate_predictions(predictions).collect()
    results = predictions.select("label_id", "is_match", "probability", "predicted")
    return finish_job(
        "cross_validate", results, **{row.predictor: row.asDict() for row in scores}
    )


def link_with_classifier(
    left: DataFrame,
    right: DataFrame,
    labels: DataFrame,
    output: str,
    holdout_fraction: float = 0.3,
) -> JobResult:
    """Train and save a ``model``, classify all n-gram candidates, and write the ``links``."""
    model_table, links_table = (
        Table(left.sparkSession, f"{output}/{name}") for name in ("model", "links")
    )
    held_out = classifier.is_held_out(holdout_fraction, seed=0)

    def train() -> None:
        examples = classifier.build_labelled_examples(
            left, right, labels.filter(~held_out)
        )
        classifier.PairClassifier.train(examples).save(model_table)

    _, candidates = run_concurrently(
        train, lambda: classifier.build_candidate_features(left, right)
    )
    predictions = materialize(
        classifier.classify(candidates, classifier.PairClassifier.load(model_table))
    )
    links_table.replace(predictions.filter("predicted").drop("predicted"))
    labelled_pairs = labels.filter("is_match IS NOT NULL").select(
        *PAIR_KEY, held_out.alias("held_out")
    )
    results = predictions.join(labelled_pairs.distinct(), list(PAIR_KEY), "left")
    results = results.withColumn("held_out", coalesce("held_out", lit(False)))
    stats = {
        "candidates": predictions.count(),
        "links": links_table.read().count(),
        "output": output,
    }
    return finish_job("link_with_classifier", results, **stats)
