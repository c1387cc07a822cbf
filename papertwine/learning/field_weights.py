"""Unsupervised estimation of per-field match weights for record linkage.

Implements the Fellegi-Sunter model (1969), fitted by expectation-maximization (EM). Fitting needs
only the number of candidate pairs per agreement pattern, so the data is read once and all
iterations run on at most eight counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from papertwine.functions.similarity import bounded_edit_similarity
from papertwine.operators.ngram_blocking import (
    AUTHOR_NGRAMS,
    NgramBlocking,
    candidate_pairs,
)
from papertwine.runtime import create_local_df
from papertwine.schema import PAPER_FIELDS

FIELDS = ("title", "authors", "venue")
# Parameters are clamped this far from 0 and 1 so that no pattern gets zero probability.
PROBABILITY_EPSILON = 0.000001

AgreementPattern = tuple[bool, ...]


def count_agreement_patterns(
    left: DataFrame,
    right: DataFrame,
    blocking: NgramBlocking = AUTHOR_NGRAMS,
    threshold: float = 0.9,
) -> dict[AgreementPattern, int]:
    """Count the candidate row pairs for each agreement pattern over :data:`FIELDS`.

    Titles and authors agree if their edit similarity is at least ``threshold``; venues agree if
    they are equal. Null and empty values never agree.
    """

    def is_similar(field: str) -> Column:
        columns = col(f"left_{field}"), col(f"right_{field}")
        return bounded_edit_similarity(*columns, threshold).isNotNull()

    same_venue = expr("coalesce(left_venue = right_venue AND left_venue != '', false)")
    left, right = (df.groupBy(*PAPER_FIELDS).count() for df in (left, right))
    counts = (
        candidate_pairs(left, right, blocking)
        .groupBy(is_similar("title"), is_similar("authors"), same_venue)
        .agg(F.sum(col("left_count") * col("right_count")))
    )
    return dict(sorted((tuple(pattern), count) for *pattern, count in counts.collect()))


@dataclass(frozen=True)
class FieldWeights:
    """Parameters of the Fellegi-Sunter model.

    Attributes:
        match_share: prior probability that a candidate pair is a match.
        in_match: per-field probability of agreement given a match (m-probability).
        in_non_match: per-field probability of agreement given a non-match (u-probability).
    """

    match_share: float = 0.1
    in_match: tuple[float, ...] = (0.9,) * len(FIELDS)
    in_non_match: tuple[float, ...] = (0.1,) * len(FIELDS)

    @classmethod
    def fit(
        cls, counts: Mapping[AgreementPattern, int], iterations: int = 20
    ) -> FieldWeights:
        """Fit the model with ``iterations`` EM steps, starting from the default weights."""
        weights = cls()
        for _ in range(iterations if counts else 0):
            weights = weights._refined(counts)
        return weights

    def match_probability(self, pattern: AgreementPattern) -> float:
        """Return the posterior probability that a pair with this pattern is a match."""
        return self._posteriors(pattern)[0]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per field with its agreement and disagreement weights in bits."""
        rows = [
            (
                field,
                self.match_share,
                m,
                u,
                math.log2(m / u),
                math.log2((1 - m) / (1 - u)),
            )
            for field, m, u in zip(
                FIELDS, self.in_match, self.in_non_match, strict=True
            )
        ]
        schema = (
            "field STRING, match_share DOUBLE, in_match DOUBLE, in_non_match DOUBLE,"
            " agreement_bits DOUBLE, disagreement_bits DOUBLE"
        )
        return create_local_df(spark, rows, schema)

    def _posteriors(self, pattern: AgreementPattern) -> tuple[float, float]:
        def likelihood(probs: tuple[float, ...]) -> float:
            fields = zip(pattern, probs, strict=True)
            return math.prod(prob if agrees else 1 - prob for agrees, prob in fields)

        match = self.match_share * likelihood(self.in_match)
        non_match = (1 - self.match_share) * likelihood(self.in_non_match)
        return match / (match + non_match), non_match / (match + non_match)

    def _refined(self, counts: Mapping[AgreementPattern, int]) -> FieldWeights:
        matches, non_matches = (
            {
                pattern: count * self._posteriors(pattern)[class_idx]
                for pattern, count in counts.items()
            }
            for class_idx in range(2)
        )

        def estimate_agreement_probs(
            expected_counts: Mapping[AgreementPattern, float],
        ) -> tuple[float, ...]:
            agreement_counts = (
                sum(n for p, n in expected_counts.items() if p[i])
                for i in range(len(FIELDS))
            )
            return tuple(
                _clamp(count / sum(expected_counts.values()))
                for count in agreement_counts
            )

        match_share = _clamp(sum(matches.values()) / sum(counts.values()))
        return FieldWeights(
            match_share,
            estimate_agreement_probs(matches),
            estimate_agreement_probs(non_matches),
        )


def _clamp(probability: float) -> float:
    return min(max(probability, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON)
