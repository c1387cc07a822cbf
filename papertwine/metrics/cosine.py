"""TF-IDF cosine similarity with prefix filtering on the rarest terms of each text.

Terms are sorted by ascending document frequency. A pair's cosine is bounded by the norm of either
vector's suffix starting at their first shared term. The first shared term of a similar pair must
therefore be in the prefix, which ends where the suffix norm drops below the threshold (Bayardo, Ma
and Srikant, "Scaling up all pairs similarity search", 2007). Frequent terms are never join keys.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from papertwine.functions.numbers import EPSILON
from papertwine.functions.similarity import cosine
from papertwine.metrics.base import Metric, SignatureScheme
from papertwine.operators.tfidf import TfidfModel

# At or above this threshold, prefix terms are few and rare enough to be selective individually.
HIGH_THRESHOLD = 0.7
# Texts with more terms than this would generate too many term pairs and fall back to single terms.
MAX_PAIRED_TERMS = 48


@dataclass(frozen=True)
class TfidfCosine(Metric):
    """TF-IDF cosine similarity. If ``model`` is None, one is fitted on the input texts."""

    model: TfidfModel | None = None

    def fingerprint(self) -> str:
        return f"TfidfCosine({self.model and self.model.fingerprint()})"

    def fit(self, corpus: DataFrame) -> Metric:
        return self if self.model else replace(self, model=TfidfModel.fit(corpus))

    def with_features(self, texts: DataFrame) -> DataFrame:
        return self.model.with_vectors(texts, "features")

    def score(self, left: Column, right: Column) -> Column:
        return cosine(left, right)

    def signatures(self, threshold: float) -> SignatureScheme:
        if threshold >= HIGH_THRESHOLD:
            return RareTermSignatures(threshold)
        return TermPairSignatures(threshold)


@dataclass(frozen=True)
class RareTermSignatures(SignatureScheme):
    """Emits each prefix term as a signature, with its squared suffix norm as the sketch."""

    threshold: float

    def sketch(self, profiles: DataFrame) -> DataFrame:
        # remaining[i] is the squared norm of the vector suffix starting at term i.
        return profiles.selectExpr(
            "*",
            "aggregate(map_values(features), array(1D), (sums, weight) ->"
            " array_append(sums, element_at(sums, -1) - weight * weight)) AS remaining",
        )

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        prefix_terms = self._leading_terms(profiles)
        return prefix_terms.selectExpr(
            "*", "term AS signature", "remaining[place] AS sketch"
        )

    def plausible(self, left: str, right: str) -> Column:
        return col(left) * col(right) >= self._least_square

    @property
    def _least_square(self) -> float:
        return self.threshold**2 - EPSILON

    def _leading_terms(self, profiles: DataFrame) -> DataFrame:
        terms = profiles.selectExpr(
            "*", "posexplode(features) AS (place, term, weight)"
        )
        return terms.filter(expr("remaining[place]") >= self._least_square)


@dataclass(frozen=True)
class TermPairSignatures(RareTermSignatures):
    """Emits term pairs as signatures, for low thresholds where single terms are not selective.

    Two texts join on their first two shared terms, or on a single term if they share only one.
    Their cosine is bounded by the norm of the first shared term plus the suffix starting at the
    second, so each prefix term is paired with later terms while that norm meets the threshold.
    Long texts join all other texts on single terms instead, using a separate key space per side.
    Neither case produces false negatives.
    """

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        is_short = f"size(features) <= {MAX_PAIRED_TERMS}"
        # Negative `follower` values tag single-term keys: -1 for long left texts, -2 for long right.
        short_tags, long_tags = {"left": ("-2", "-1"), "right": ("-1", "-1, -2")}[side]
        second_positions = (
            f"if({is_short}, array_append(sequence(place, size(features) - 1), {short_tags}),"
            f" array({long_tags}))"
        )
        term_pairs = self._leading_terms(profiles).selectExpr(
            "*", f"explode({second_positions}) AS follower"
        )
        return term_pairs.selectExpr(
            "*",
            "xxhash64(term, least(follower, 0), get(map_keys(features), follower)) AS signature",
            "if(follower < 0, remaining[place],"
            " weight * weight + if(follower = place, 0, remaining[follower])) AS sketch",
        ).filter(col("sketch") >= self._least_square)
