"""Match propagation: accept weak links that share an author confirmed by stronger links.

Only rows that share an author name can be linked this way, and few rows in a year do, so names
serve as the signatures. A *prolific* name is a hot key that would generate too many pairs. Its rows
are joined on both the name and text segment signatures, which yields the same links.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
)

from papertwine.functions.numbers import meets_threshold
from papertwine.functions.text import split_author_names
from papertwine.metrics.base import InMemoryJoinSpec, SignatureScheme
from papertwine.metrics.edit import EditSimilarity
from papertwine.metrics.letter_counts import LetterCountSketch
from papertwine.operators.matching import MatchRule, match_rows
from papertwine.operators.sides import is_left, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.text_join import (
    TextProfile,
    find_tiled_candidates,
    find_candidates,
    filter_by_similarity,
    expand_to_row_pairs_by_digest,
    profile_texts,
    verify,
)
from papertwine.runtime import (
    broadcast_if_small,
    has_rows,
    materialize,
    spread,
    run_concurrently,
    union_all,
    new_work_dir,
    materialize_iteration,
)
from papertwine.schema import PAIR_KEY
from papertwine.sources.store import Table

# A name is prolific in a year if it has at least this many texts on each side. Below this, a text
# has fewer candidates under the name than it would have segment signatures.
PROLIFIC_TEXTS = 500

_LINK_KEY = ["left_text_id", "right_text_id"]
_TEXT_AND_AUTHORS = ("text", "authors")


@dataclass(frozen=True, eq=False)
class _AuthorNameSignatures(SignatureScheme):
    """Scheme that uses a row's author names as signatures, except ``prolific`` ones in its block."""

    threshold: float
    prolific: DataFrame | None = None
    letters: LetterCountSketch = LetterCountSketch(depth=6)

    def sketch(self, profiles: DataFrame) -> DataFrame:
        return self.letters.sketch(profiles)

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        author_rows = _explode_author_names(profiles)
        if self.prolific is not None:
            author_rows = author_rows.join(
                self.prolific, self.prolific.columns, "left_anti"
            )
        return author_rows.withColumnRenamed("name", "signature")

    def plausible(self, left: str, right: str) -> Column:
        return self.letters.may_reach(left, right, self.threshold)

    def holding(self) -> InMemoryJoinSpec:
        # Without tiling, each candidate is shuffled along with a text and its authors.
        return InMemoryJoinSpec(signature_bytes=220, meeting_bytes=50, sketch_bytes=88)


def propagate_by_authors(
    left: DataFrame,
    right: DataFrame,
    strong_threshold: float = 0.9,
    weak_threshold: float = 0.7,
) -> DataFrame:
    """Match by edit similarity within years, as ``left_id, right_id, similarity, first_round``.

    Step 0 accepts row pairs that meet ``strong_threshold``. An author name is confirmed once it
    appears in both rows of an accepted pair. Each later step accepts pairs that meet
    ``weak_threshold`` and share a confirmed name, until no new pairs are added.
    """
    if not 0 < weak_threshold <= strong_threshold:
        raise ValueError(
            f"the weak threshold must be in (0, {strong_threshold}], got {weak_threshold}"
        )
    rule = MatchRule("levenshtein", strong_threshold)

    def find_strong_pairs() -> DataFrame:
        return match_rows(left, right, rule, repeats=False).withColumn("step", lit(0))

    def find_weak_pairs() -> DataFrame:
        sides = [rule.texts(side, "paper_id", "authors") for side in (left, right)]
        profiles = profile_texts(
            *sides,
            rule.keys,
            _AuthorNameSignatures(weak_threshold),
            by=_TEXT_AND_AUTHORS,
        )
        links = _propagate_links(
            materialize(_link_by_shared_author(*profiles, rule.keys, weak_threshold)),
            strong_threshold,
        )
        return expand_to_row_pairs_by_digest(
            links, *sides, rule.keys, _TEXT_AND_AUTHORS, repeats=False
        )

    results = run_concurrently(find_strong_pairs, find_weak_pairs)
    return (
        union_all(pairs.select(*PAIR_KEY, "similarity", "step") for pairs in results)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("similarity").alias("similarity"), F.min("step").alias("first_round")
        )
    )


def _explode_author_names(texts: DataFrame) -> DataFrame:
    return texts.withColumn("name", explode(split_author_names("authors")))


def _link_by_shared_author(
    left: TextProfile, right: TextProfile, on: Sequence[str], threshold: float
) -> DataFrame:
    """Return distinct links between texts that share an author name and meet ``threshold``."""
    name_keys = [*on, "name"]
    metric = EditSimilarity()
    min_side_count = least(count_if(is_left()), count_if(~is_left())).alias("texts")
    names = union_sides(
        *(
            _explode_author_names(profile.texts).select(name_keys)
            for profile in (left, right)
        )
    )
    name_counts = names.groupBy(name_keys).agg(min_side_count)
    prolific = materialize(
        name_counts.filter(col("texts") >= PROLIFIC_TEXTS).select(name_keys)
    )
    prolific = broadcast_if_small(prolific) if has_rows(prolific) else None
    name_scheme = _AuthorNameSignatures(threshold, prolific)
    segment_scheme = metric.signatures(threshold)

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        return verify(
            pairs.select(_LINK_KEY),
            left,
            right,
            on,
            metric,
            threshold,
            _TEXT_AND_AUTHORS,
        )

    def build_prolific_profile(profile: TextProfile) -> TextProfile:
        author_rows = _explode_author_names(profile.texts).join(
            prolific, name_keys, "left_semi"
        )
        author_rows = spread(
            author_rows.select(*name_keys, "text_id", "copies", "text"),
            "text_id",
            "name",
        )
        texts = materialize(segment_scheme.sketch(author_rows))
        return TextProfile(texts, *texts.agg(count("*"), F.sum(length("text"))).first())

    # Pair counts are quadratic in a name's text count, so score pairs in the stage that joins them.
    pairs = find_tiled_candidates(left, right, on, name_scheme, _TEXT_AND_AUTHORS)
    if pairs is None:
        regular_links = verify_candidates(find_candidates(left, right, on, name_scheme))
    else:
        regular_links = filter_by_similarity(pairs.drop("hits"), metric, threshold)
    if prolific is None:
        return regular_links
    regular_links = materialize(regular_links)
    prolific_candidates = find_candidates(
        *map(build_prolific_profile, (left, right)), name_keys, segment_scheme
    )
    new_candidates = spread(prolific_candidates, *_LINK_KEY).join(
        regular_links, _LINK_KEY, "left_anti"
    )
    return regular_links.unionByName(verify_candidates(new_candidates))


def _propagate_links(links: DataFrame, strong_threshold: float) -> DataFrame:
    """Return the accepted weak ``links`` and their ``step``, using breadth-first search."""
    shared_names = array_intersect(
        split_author_names("left_authors"), split_author_names("right_authors")
    )
    is_strong = meets_threshold(col("similarity"), strong_threshold).alias("is_strong")
    link_names = materialize_iteration(
        links.select(*_LINK_KEY, is_strong, explode(shared_names).alias("name"))
    )
    weak_links = link_names.filter("NOT is_strong").drop("is_strong")
    work_dir = new_work_dir(links.sparkSession, "confirmed-names")
    confirmed = Table(links.sparkSession, work_dir, schema="name STRING, step INT")
    frontier = link_names.filter("is_strong").select("name").distinct()
    # Each step appends only newly confirmed names. Link steps are derived from them after the loop.
    for step in itertools.count(1):
        frontier = materialize_iteration(frontier)
        if not has_rows(frontier):
            break
        confirmed.append(frontier.withColumn("step", lit(step)))
        accepted_links = materialize(
            weak_links.join(broadcast_if_small(frontier), "name").select(_LINK_KEY)
        )
        neighbors = weak_links.join(
            broadcast_if_small(accepted_links), _LINK_KEY, "left_semi"
        )
        frontier = (
            neighbors.select("name")
            .distinct()
            .join(confirmed.read(), "name", "left_anti")
        )
    steps_by_link = lookup_join(weak_links, confirmed.read(), ["name"]).groupBy(
        _LINK_KEY
    )
    return materialize(
        links.join(steps_by_link.agg(F.min("step").alias("step")), _LINK_KEY)
    )
