"""Logistic regression classifier for pairs of papers, trained on match labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, get

from papertwine.functions.numbers import uniform_hash
from papertwine.functions.text import digest
from papertwine.learning.features import (
    SIMILARITY_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    compare,
    prepare_papers,
)
from papertwine.operators.evaluation import rate_each
from papertwine.operators.ngram_blocking import (
    AUTHOR_NGRAMS,
    NgramBlocking,
    candidate_pairs,
)
from papertwine.operators.scoring import listed_papers, row_pairs
from papertwine.operators.sides import split_sides, union_sides
from papertwine.operators.text_join import expand_to_row_pairs
from papertwine.runtime import parallel_map, materialize, create_local_df, spread
from papertwine.schema import PAIR_KEY, PAPER_FIELDS, PAPER_KEY
from papertwine.sources.store import Table

REGULARIZATION = 0.0005
# Round weights so that they do not depend on the floating-point summation order across tasks.
WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class PairClassifier:
    """Logistic model with an intercept and one weight per feature, scored as a column expression."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def train(cls, examples: DataFrame) -> PairClassifier:
        """Fit a model on the ``features`` and ``is_match`` columns.

        A synthetic match and non-match are always added, so even empty input gives a usable model.
        """
        synthetic_examples = create_local_df(
            examples.sparkSession,
            [
                ([label] * len(SIMILARITY_FEATURES) + [0.0] * len(FLAG_FEATURES), label)
                for label in (0.0, 1.0)
            ],
            "features ARRAY<DOUBLE>, label DOUBLE",
        )
        training_df = examples.selectExpr(
            "features", "double(is_match) AS label"
        ).unionByName(synthetic_examples)
        weighted_df = materialize(training_df.groupBy("features", "label").count())
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="count",
            regParam=REGULARIZATION,
            maxIter=12,
            tol=1e-3,
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector("features"))
        )
        intercept, *weights = (
            round(float(value), WEIGHT_DIGITS)
            for value in (model.intercept, *model.coefficients)
        )
        return cls(intercept, tuple(weights))

    @classmethod
    def load(cls, table: Table) -> PairClassifier:
        """Load the classifier most recently saved to ``table``."""
        weights = dict(table.read().select("feature", "weight").collect())
        if set(weights) != {"intercept", *FEATURES}:
            raise ValueError(f"the model in {table.path} was trained on other features")
        return cls(weights["intercept"], tuple(weights[name] for name in FEATURES))

    def save(self, table: Table) -> None:
        """Save the weights by feature name, overwriting any existing model."""
        rows = [
            ("intercept", self.intercept),
            *zip(FEATURES, self.weights, strict=True),
        ]
        table.replace(
            create_local_df(
                table.spark, rows, "feature STRING, weight DOUBLE"
            ).coalesce(1)
        )

    def probability(self) -> Column:
        """Return the match probability computed from the ``features`` column."""
        terms = "".join(
            f" + {weight}D * features[{i}]" for i, weight in enumerate(self.weights)
        )
        return expr(f"1 / (1 + exp(-({self.intercept}D{terms})))")


def build_labelled_examples(
    left: DataFrame, right: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return labels whose papers both exist, with the ``features`` of their most similar rows.

    If an id has multiple distinct rows, all of them are compared, regardless of year.
    """
    valid_labels = labels.filter("is_match IS NOT NULL")
    papers = spread(
        listed_papers(union_sides(left, right), valid_labels), *PAPER_KEY, "title"
    )
    papers = materialize(prepare_papers(papers).select(*PAPER_KEY, "paper"))
    similarity_sum = f"aggregate(slice(features, 1, {len(SIMILARITY_FEATURES)}), 0D, (sum, value) -> sum + value)"
    best_features = (
        row_pairs(valid_labels, papers, [])
        .withColumn("features", compare())
        .groupBy(*PAIR_KEY)
        .agg(
            expr(
                f"max(struct(features[0], {similarity_sum}, features)).features AS features"
            )
        )
    )
    return materialize(valid_labels.join(best_features, list(PAIR_KEY)))


def build_candidate_features(
    left: DataFrame, right: DataFrame, blocking: NgramBlocking = AUTHOR_NGRAMS
) -> DataFrame:
    """Return ``left_id, right_id, features`` for n-gram candidates, comparing duplicates once."""
    papers = union_sides(left, right).withColumn("row", digest(*PAPER_FIELDS))
    distinct_rows = papers.groupBy("side", "row", *PAPER_FIELDS).agg(
        count("*").alias("copies")
    )
    prepared_rows = materialize(prepare_papers(spread(distinct_rows, "row")))
    pairs = candidate_pairs(*split_sides(prepared_rows), blocking)
    pair_features = materialize(
        pairs.withColumn("features", compare()).select(
            "left_row", "right_row", "left_copies", "right_copies", "features"
        )
    )
    id_lookups = split_sides(papers.select(*PAPER_KEY, "row").distinct())
    return expand_to_row_pairs(pair_features, *id_lookups, on=[], by=["row"]).select(
        *PAIR_KEY, "features"
    )


def is_held_out(fraction: float, seed: int) -> Column:
    """Assign an id pair and all its labels to the held-out set with probability ``fraction``."""
    return uniform_hash(seed, *PAIR_KEY) < fraction


def cross_validate(examples: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Add out-of-fold ``probability`` and ``predicted`` columns, with folds grouped by id pair."""
    fold = floor(uniform_hash(seed, *PAIR_KEY) * folds).cast("int")
    models = parallel_map(
        PairClassifier.train, [examples.filter(fold != n) for n in range(folds)]
    )
    probability = get(array(*(model.probability() for model in models)), fold)
    return examples.withColumn("probability", probability).selectExpr(
        "*", "probability >= 0.5 AS predicted"
    )


def evaluate_predictions(examples: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for the model and ``plain_rule``, keyed by ``predictor``."""
    predictions = [
        ({"predictor": "model"}, col("predicted")),
        (
            {"predictor": "plain_rule"},
            col("features")[FEATURES.index("plain_rule")] > 0,
        ),
    ]
    return rate_each(examples, col("is_match"), predictions)


def classify(candidates: DataFrame, model: PairClassifier) -> DataFrame:
    """Return ``left_id, right_id, probability, predicted`` using each id pair's highest score."""
    max_scores = candidates.groupBy(*PAIR_KEY).agg(
        F.max(model.probability()).alias("probability")
    )
    return max_scores.selectExpr("*", "probability >= 0.5 AS predicted")
