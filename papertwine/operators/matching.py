"""Rule-based matching of papers from two sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertwine.functions.text import concat_key_columns, normalize
from papertwine.metrics import Metric, get_metric
from papertwine.operators.ngram_blocking import (
    NgramBlocking,
    candidate_pairs,
    filter_by_shared_gram,
    oversized_blocks,
    filter_blockable_rows,
)
from papertwine.operators.sides import require_columns
from papertwine.operators.text_join import (
    filter_by_similarity,
    link_texts,
    expand_to_row_pairs_by_digest,
)
from papertwine.runtime import materialize
from papertwine.schema import PAIR_KEY, SIDES


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether two rows refer to the same paper.

    Attributes:
        metric: a registered name or a :class:`~papertwine.metrics.Metric`.
        threshold: the minimum similarity for a match, in (0, 1].
        columns: columns concatenated with a single space to form the comparison text.
        block_on: only rows with equal, non-null values in these columns are compared.
        require_equal: like ``block_on``, but applied regardless of blocking. Defaults to the year.
        ngrams: only rows that also share an n-gram are compared.
        normalized: whether to normalize case, accents and punctuation before comparing.
    """

    metric: str | Metric = "levenshtein"
    threshold: float = 0.9
    columns: tuple[str, ...] = ("title", "authors")
    block_on: tuple[str, ...] = ("pub_year",)
    require_equal: tuple[str, ...] = ("pub_year",)
    ngrams: NgramBlocking | None = None
    normalized: bool = False

    def __post_init__(self) -> None:
        for name in ("columns", "block_on", "require_equal"):
            value = getattr(self, name)
            object.__setattr__(
                self, name, (value,) if isinstance(value, str) else tuple(value)
            )
        get_metric(self.metric)
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must be in (0, 1], got {self.threshold}")
        if not self.columns:
            raise ValueError("a rule must compare at least one column")
        if self.ngrams and self.ngrams.column in self.keys:
            raise ValueError(
                f"{self.ngrams.column!r} cannot be both a key and the gram column"
            )

    @property
    def keys(self) -> list[str]:
        """The join keys: columns that must be equal for rows to match."""
        return list(dict.fromkeys([*self.block_on, *self.require_equal]))

    @property
    def input_columns(self) -> list[str]:
        """All columns that the rule reads."""
        ngram_columns = [self.ngrams.column] if self.ngrams else []
        return list(dict.fromkeys([*self.keys, *self.columns, *ngram_columns]))

    @property
    def counts_repeats(self) -> bool:
        """Whether duplicate rows can affect the matches, as they do under a block size limit."""
        return self.ngrams is not None and self.ngrams.max_block_size is not None

    def fingerprint(self) -> str:
        """Return a rule identifier that is stable across processes, for keying stored results."""
        return repr(vars(self) | {"metric": get_metric(self.metric).fingerprint()})

    def text(self) -> Column:
        """Build the comparison text column."""
        text = concat_key_columns(*self.columns)
        return (normalize(text) if self.normalized else text).alias("text")

    def texts(self, papers: DataFrame, *keep: str) -> DataFrame:
        """Return ``*keys, *keep, text`` for each row of ``papers``."""
        require_columns(papers, [*self.input_columns, *keep])
        return papers.select(*dict.fromkeys([*self.keys, *keep]), self.text())


EDIT_RULE = MatchRule("levenshtein", 0.9)
BASELINE_RULE = MatchRule("char_jaccard", 0.9)


def match_texts(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return links between matching distinct texts; see :mod:`papertwine.operators.text_join`."""
    left, right, metric = prepare_search_inputs(left, right, rule)
    return link_texts(left, right, rule.keys, metric, rule.threshold)


def prepare_search_inputs(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame, Metric]:
    """Return both sides as ``*keys, text`` and the fitted metric. Rejects n-gram blocking."""
    if rule.ngrams:
        raise ValueError(
            "n-gram blocking depends on more than the text; use match_rows"
        )
    left, right = rule.texts(left), rule.texts(right)
    return left, right, fit_metric(rule.metric, left, right)


def match_rows(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule = EDIT_RULE,
    keep: Sequence[str] = ("paper_id",),
    skipped: DataFrame | None = None,
    repeats: bool = True,
) -> DataFrame:
    """Return one row per matching row pair, so duplicate rows produce duplicate pairs.

    The output has the rule's key columns, the ``keep`` columns of both rows with a side prefix
    (``paper_id`` becomes ``left_id`` and ``right_id``), and ``similarity``. Under a block size
    limit, ``skipped`` can supply precomputed oversized n-grams. If ``repeats`` is false, rows
    are deduplicated on the ``keep`` columns and the values that the rule compares.
    """
    blocking = rule.ngrams
    extra_cols = [blocking.column] if blocking and blocking.column not in keep else []
    sides = [rule.texts(side, *keep, *extra_cols) for side in (left, right)]
    if rule.normalized:
        sides = [materialize(side) for side in sides]
    if rule.counts_repeats and skipped is None:
        skipped = materialize(oversized_blocks(left, right, blocking))
    metric = fit_metric(rule.metric, *sides)
    if blocking:
        sides = filter_blockable_rows(*sides, blocking)
    if blocking and metric.signatures(rule.threshold) is None:
        sides = sides if repeats else [side.distinct() for side in sides]
        pairs = _score_ngram_candidates(*sides, rule, metric, skipped)
    else:
        # Similarity is far more selective than sharing an n-gram, so the n-gram filter runs last.
        links = link_texts(*sides, rule.keys, metric, rule.threshold)
        pairs = expand_to_row_pairs_by_digest(links, *sides, rule.keys, repeats=repeats)
        if blocking:
            pairs = filter_by_shared_gram(pairs, blocking, skipped)
    return pairs.drop(
        *(f"{side}_{name}" for side in SIDES for name in ("text", *extra_cols))
    )


def match_ids(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule = EDIT_RULE,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Return ``left_id, right_id, similarity`` with the highest score per matching id pair."""
    return max_similarity_per_pair(
        match_rows(left, right, rule, skipped=skipped, repeats=False)
    )


def deduplicate_rows(papers: DataFrame, rule: MatchRule) -> DataFrame:
    """Select ``paper_id`` and the rule's input columns, and drop duplicate rows."""
    columns = list(dict.fromkeys(["paper_id", *rule.input_columns]))
    require_columns(papers, columns)
    return papers.select(columns).distinct()


def max_similarity_per_pair(pairs: DataFrame) -> DataFrame:
    """Return the highest ``similarity`` for each id pair."""
    return pairs.groupBy(*PAIR_KEY).agg(F.max("similarity").alias("similarity"))


def fit_metric(metric: str | Metric, left: DataFrame, right: DataFrame) -> Metric:
    """Resolve ``metric`` and fit it on the ``text`` column of both sides."""
    return get_metric(metric).fit(left.select("text").unionByName(right.select("text")))


def with_fitted_metric(rule: MatchRule, left: DataFrame, right: DataFrame) -> MatchRule:
    """Return ``rule`` with its metric fitted on the full inputs, for reuse on subsets."""
    return replace(
        rule, metric=fit_metric(rule.metric, rule.texts(left), rule.texts(right))
    )


def _score_ngram_candidates(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    metric: Metric,
    skipped: DataFrame | None,
) -> DataFrame:
    left = metric.with_features(left)
    right = metric.with_features(right)
    pairs = candidate_pairs(left, right, rule.ngrams, rule.keys, skipped).drop(
        "shared_grams"
    )
    return filter_by_similarity(pairs, metric, rule.threshold)
