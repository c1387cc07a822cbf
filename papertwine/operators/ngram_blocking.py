"""Character n-gram blocking: rows are candidates if they share a substring in a given column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    startswith,
    xxhash64,
)

from papertwine.functions.numbers import total
from papertwine.functions.text import char_ngrams, digest, ngram_set, shares_ngram
from papertwine.metrics.base import InMemoryJoinSpec, SignatureScheme
from papertwine.operators.sides import (
    count_sides,
    require_columns,
    side_column_name,
    union_sides,
)
from papertwine.operators.skew import lookup_join
from papertwine.operators.text_join import (
    TextProfile,
    attach_texts,
    find_tiled_candidates,
    find_candidates,
    expand_to_row_pairs,
    profile_texts,
)
from papertwine.runtime import materialize, spread
from papertwine.schema import SIDES


@dataclass(frozen=True)
class NgramBlocking:
    """Blocking config with one block per substring of ``length`` code points in ``column``.

    N-grams that occur in more than ``max_block_size`` rows, across both sources and all years, are
    skipped. The limit changes the result and is never needed for speed, so it is off by default.
    """

    column: str = "authors"
    length: int = 10
    max_block_size: int | None = None

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"gram length must be at least 1, got {self.length}")
        if self.max_block_size is not None and self.max_block_size < 0:
            raise ValueError(
                f"block size limit must not be negative, got {self.max_block_size}"
            )


AUTHOR_NGRAMS = NgramBlocking("authors", 10)


def value_counts(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return ``value, left_rows, right_rows``, so each distinct value is tokenized only once."""
    values = union_sides(left.select(column), right.select(column)).dropna()
    counts = values.groupBy(col(column).alias("value")).agg(*count_sides("rows"))
    return spread(counts, "value")


def block_sizes(
    left: DataFrame, right: DataFrame, blocking: NgramBlocking
) -> DataFrame:
    """Return ``gram, left_rows, right_rows, pairs`` for every n-gram in either source."""
    return (
        value_counts(left, right, blocking.column)
        .withColumn("gram", explode(ngram_set("value", blocking.length)))
        .groupBy("gram")
        .agg(
            total("left_rows").alias("left_rows"),
            total("right_rows").alias("right_rows"),
        )
        .withColumn("pairs", col("left_rows") * col("right_rows"))
    )


def oversized_blocks(
    left: DataFrame, right: DataFrame, blocking: NgramBlocking
) -> DataFrame:
    """Return ``gram, block_size`` for blocks that exceed ``blocking.max_block_size``."""
    sizes = block_sizes(left, right, blocking)
    sizes = sizes.select(
        "gram", (col("left_rows") + col("right_rows")).alias("block_size")
    )
    return sizes.filter(col("block_size") > lit(blocking.max_block_size))


def build_block_index(
    papers: DataFrame, keys: Sequence[str], blocking: NgramBlocking
) -> DataFrame:
    """Build an inverted index of n-gram counts per paper: ``gram, *keys, occurrences``."""
    require_columns(papers, [*keys, blocking.column])
    rows = papers.groupBy(*keys, col(blocking.column).alias("value")).count()
    rows = rows.withColumn("paper", xxhash64(lit(0), *keys))
    values_per_paper = rows.groupBy("paper").agg(count("*").alias("values"))
    ngrams = char_ngrams("value", blocking.length)
    # Most papers have one value with no duplicate n-grams, so they skip the aggregation shuffle.
    needs_aggregation = (col("values") > 1) | (
        size(array_distinct(ngrams)) < size(ngrams)
    )
    rows = spread(lookup_join(rows, values_per_paper, ["paper"]), *keys, "value")
    rows = materialize(
        rows.select(*keys, "value", "count", needs_aggregation.alias("repeats"))
    )
    unique, repeated = (
        rows.filter(condition).select(
            explode(ngrams).alias("gram"), *keys, expr("count AS occurrences")
        )
        for condition in ("NOT repeats", "repeats")
    )
    return unique.union(repeated.groupBy("gram", *keys).agg(total("occurrences")))


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    blocking: NgramBlocking,
    on: Sequence[str] = ("pub_year",),
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Return one row for each row pair that has equal ``on`` keys and shares an n-gram.

    The output has ``*on``, both rows' other columns with a side prefix, and ``shared_grams``. The
    n-gram join runs on distinct column values, so duplicates add no comparisons. Pairs can far
    outnumber rows, so they carry only ids until the final join.
    """
    links, profiles = _link_values(left, right, blocking, on, skipped)
    join_keys = [*on, blocking.column]
    left, right = (
        df.join(profile.texts.select(*join_keys, "text_id"), join_keys)
        for df, profile in zip((left, right), profiles, strict=True)
    )
    pairs = expand_to_row_pairs(materialize(links), left, right, on, by=["text_id"])
    return pairs.drop("left_text_id", "right_text_id")


def count_candidates(
    left: DataFrame,
    right: DataFrame,
    blocking: NgramBlocking,
    on: Sequence[str] = ("pub_year",),
) -> int:
    """Count the rows that :func:`candidate_pairs` would return."""
    links, _ = _link_values(left, right, blocking, on, skipped=None)
    return links.agg(total(col("left_copies") * col("right_copies"))).first()[0]


def filter_blockable_rows(
    left: DataFrame, right: DataFrame, blocking: NgramBlocking
) -> list[DataFrame]:
    """Prefilter both sides to drop rows that cannot belong to any block.

    Drops values that are too short for an n-gram, or so frequent that all their n-grams are skipped.
    """
    column = blocking.column
    sides = [side.filter(F.length(column) >= blocking.length) for side in (left, right)]
    if blocking.max_block_size is None:
        return sides
    hot_values = materialize(
        value_counts(*sides, column)
        .filter(col("left_rows") + col("right_rows") > blocking.max_block_size)
        .select(col("value").alias(column))
    )
    return [side.join(hot_values, column, "left_anti") for side in sides]


def filter_by_shared_gram(
    pairs: DataFrame, blocking: NgramBlocking, skipped: DataFrame | None = None
) -> DataFrame:
    """Return the ``pairs`` whose blocking column values share an n-gram not in ``skipped``."""
    left, right = (col(side_column_name(side, blocking.column)) for side in SIDES)
    if skipped is None:
        return pairs.filter(shares_ngram(left, right, blocking.length))
    pairs = materialize(pairs.withColumn("_values", digest(left, right)))
    shared_ngrams = array_intersect(
        *(char_ngrams(value, blocking.length) for value in (left, right))
    )
    valid_digests = (
        spread(pairs.select("_values", left, right).distinct(), "_values")
        .select("_values", explode(shared_ngrams).alias("gram"))
        .join(skipped, "gram", "left_anti")
        .select("_values")
        .distinct()
    )
    return lookup_join(pairs, valid_digests, ["_values"], "left_semi").drop("_values")


def _link_values(
    left: DataFrame,
    right: DataFrame,
    blocking: NgramBlocking,
    on: Sequence[str],
    skipped: DataFrame | None,
) -> tuple[DataFrame, tuple[TextProfile, TextProfile]]:
    for side in (left, right):
        require_columns(side, [*on, blocking.column])
    if blocking.max_block_size is not None and skipped is None:
        skipped = materialize(oversized_blocks(left, right, blocking))
    signatures = _GramSignatures(blocking, skipped)
    profiles = profile_texts(left, right, on, signatures, by=[blocking.column])
    links = find_tiled_candidates(*profiles, on, signatures, [])
    if links is None:
        links = attach_texts(
            find_candidates(*profiles, on, signatures), *profiles, on, []
        )
    return links.selectExpr("* EXCEPT (hits)", "int(hits) AS shared_grams"), profiles


@dataclass(frozen=True, eq=False)
class _GramSignatures(SignatureScheme):
    """Scheme that uses each n-gram as both signature and sketch, so hit counts are exact."""

    blocking: NgramBlocking
    skipped: DataFrame | None

    def emit(self, profiles: DataFrame, side: str) -> DataFrame:
        distinct_ngrams = ngram_set(self.blocking.column, self.blocking.length)
        ngrams = profiles.withColumn("gram", explode(distinct_ngrams))
        if self.skipped is not None:
            ngrams = ngrams.join(self.skipped, "gram", "left_anti")
        return ngrams.selectExpr("*", "gram AS signature", "gram AS sketch")

    def plausible(self, left: str, right: str) -> Column:
        # For equal-length strings, startswith tests equality without widening the join's sort key.
        return startswith(left, right)

    def holding(self) -> InMemoryJoinSpec | None:
        # The anti-join against skipped n-grams may require a shuffle.
        return InMemoryJoinSpec(signature_bytes=110) if self.skipped is None else None
