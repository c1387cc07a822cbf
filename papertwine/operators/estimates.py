"""Low-cost estimates of blocking and matching output, for sizing a run in advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    rand,
    when,
)

from papertwine.functions.numbers import EPSILON, meets_threshold, total
from papertwine.functions.text import char_ngrams, ngram_set
from papertwine.metrics import SetMetric, get_metric
from papertwine.operators import key_blocking
from papertwine.operators.matching import BASELINE_RULE, MatchRule
from papertwine.operators.ngram_blocking import (
    AUTHOR_NGRAMS,
    NgramBlocking,
    value_counts,
)
from papertwine.operators.sides import is_left, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.text_join import link_texts
from papertwine.runtime import broadcast_if_small, materialize, create_local_df, spread

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Expected sample count of an n-gram at the reporting threshold. The shortlist cutoff is half
# this count, five standard deviations lower.
SHORTLIST_HITS = 100

# Sampling this many pairs bounds each count's error to 10%, or 1e-5 of the candidate count.
ENOUGH_PAIRS = 25_000_000


def estimate_block_counts(
    left: DataFrame,
    right: DataFrame,
    by: str = "pub_year",
    blocking: NgramBlocking = AUTHOR_NGRAMS,
) -> DataFrame:
    """Estimate distinct n-gram counts per value of ``by``, for each side and for both combined.

    Only HyperLogLog sketches are shuffled, never the n-grams themselves.
    """
    rows = (
        union_sides(left, right).dropna(subset=by).select("side", by, blocking.column)
    )
    sketches = (
        spread(rows.distinct(), by, blocking.column)
        .withColumn(
            "gram", explode_outer(char_ngrams(blocking.column, blocking.length))
        )
        .groupBy(by, "side")
        .agg(hll_sketch_agg("gram", HLL_PRECISION).alias("sketch"))
    )

    def estimate_distinct_ngrams(condition: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))

    return sketches.groupBy(by).agg(
        estimate_distinct_ngrams(is_left()).alias("left_blocks"),
        estimate_distinct_ngrams(~is_left()).alias("right_blocks"),
        estimate_distinct_ngrams(lit(True)).alias("all_blocks"),
    )


def find_hot_ngrams(
    left: DataFrame,
    right: DataFrame,
    share: float = 0.002,
    blocking: NgramBlocking = AUTHOR_NGRAMS,
) -> DataFrame:
    """Return ``gram, estimated_rows`` for n-grams that occur in at least ``share`` of all rows.

    N-grams are shortlisted from a fixed-size sample, and only those are counted on the full data.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    values = (
        left.select(blocking.column)
        .unionByName(right.select(blocking.column))
        .toDF("value")
    )
    min_rows = share * values.count()
    ngram = explode(ngram_set("value", blocking.length))
    fraction = SHORTLIST_HITS / max(min_rows, SHORTLIST_HITS)
    shortlist = materialize(
        spread(values.sample(fraction, seed=0).groupBy("value").count(), "value")
        .withColumn("gram", ngram)
        .groupBy("gram")
        .agg(F.sum("count").alias("hits"))
        .filter(col("hits") >= fraction * min_rows / 2)
    )
    return (
        value_counts(left, right, blocking.column)
        .withColumn("gram", ngram)
        .join(broadcast_if_small(shortlist), "gram", "left_semi")
        .groupBy("gram")
        .agg(expr("sum(left_rows + right_rows) AS estimated_rows"))
        .filter(col("estimated_rows") >= min_rows * (1 - EPSILON))
    )


def estimate_match_counts(
    left: DataFrame,
    right: DataFrame,
    thresholds: Sequence[float],
    rule: MatchRule = BASELINE_RULE,
) -> DataFrame:
    """Estimate a set metric's matching row pairs as ``threshold, candidates, estimated_matches``.

    Rows are assigned to random buckets and only pairs within a bucket are scored, so every
    candidate is equally likely to be sampled and the sample size stays bounded as the data grows.
    The bucket count is chosen to keep the error within 10%, or 1e-5 of the candidate count, at
    five standard deviations. Small catalogs use a single bucket.
    """
    if not isinstance(get_metric(rule.metric), SetMetric):
        raise ValueError("match counts can be estimated for set metrics only")
    rules = [
        replace(rule, threshold=threshold) for threshold in sorted(set(thresholds))
    ]
    num_candidates = (
        key_blocking.block_sizes(left, right, rule.keys).agg(total("pairs")).first()[0]
    )
    num_buckets = max(1, num_candidates // ENOUGH_PAIRS)
    counts = [
        min(num_candidates, n * num_buckets)
        for n in _count_sampled_matches(left, right, rules, num_buckets)
    ]
    return create_local_df(
        left.sparkSession,
        [
            (r.threshold, num_candidates, count)
            for r, count in zip(rules, counts, strict=True)
        ],
        "threshold DOUBLE, candidates BIGINT, estimated_matches BIGINT",
    )


def _count_sampled_matches(
    left: DataFrame, right: DataFrame, rules: Sequence[MatchRule], num_buckets: int
) -> list[int]:
    """Count matches per rule, using a random bucket as an additional blocking key."""
    loosest_rule = rules[0]
    join_keys = [*rules[0].keys, "bucket"]
    # Materialize the random bucket assignments so they are stable before any shuffle uses them.
    bucketed = [
        materialize(
            loosest_rule.texts(side).withColumn(
                "bucket", floor(rand(seed) * num_buckets)
            )
        )
        for seed, side in ((0, left), (1 << 32, right))
    ]
    # In large catalogs most rows have no candidate in their bucket and need no signatures.
    candidate_rows = (
        lookup_join(df, other_df.select(join_keys).distinct(), join_keys, "left_semi")
        for df, other_df in (bucketed, bucketed[::-1])
    )
    links = link_texts(
        *candidate_rows,
        join_keys,
        get_metric(loosest_rule.metric),
        loosest_rule.threshold,
    )
    num_pairs = col("left_copies") * col("right_copies")
    counts = (
        total(num_pairs, meets_threshold(col("similarity"), rule.threshold))
        for rule in rules
    )
    return list(links.agg(*counts).first())
