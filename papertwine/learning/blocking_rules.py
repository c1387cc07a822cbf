"""Learn which blocking rules to combine.

A pair is compared if any selected rule assigns its rows to the same block. Rule selection is a
weighted set cover problem (Bilenko, Kamath and Mooney, "Adaptive blocking", 2006): each rule covers
some true pairs and costs some comparisons. Costs come from block sizes on the full catalogs and
coverage from the labelled pairs, so rules are evaluated without generating candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from papertwine.functions.numbers import total
from papertwine.functions.text import empty_to_null, ngram_set, normalize_text
from papertwine.learning.classifier import is_held_out
from papertwine.operators.scoring import listed_papers
from papertwine.operators.sides import is_left, prefix_columns, split_sides, union_sides
from papertwine.runtime import (
    in_lots,
    materialize,
    create_local_df,
    spread,
    run_concurrently,
    get_partition_count,
)
from papertwine.schema import PAIR_KEY, PAPER_FIELDS, PAPER_KEY, SIDES


@dataclass(frozen=True)
class BlockingRule:
    """Blocks rows on equal ``keys`` and, optionally, a shared n-gram of ``gram_column``.

    Text is normalized before comparison (lowercased, punctuation removed). In addition to the
    paper columns, ``first_surname`` and ``last_surname`` can be used as blocking keys.
    """

    keys: tuple[str, ...] = ()
    gram_column: str | None = None
    gram_length: int = 10

    def __str__(self) -> str:
        ngram_parts = (
            [f"{self.gram_length}-gram of {self.gram_column}"]
            if self.gram_column
            else []
        )
        return " + ".join([*self.keys, *ngram_parts])

    def blocks(self) -> Column:
        """Return the hashed block keys for a normalized row, or null if any key is null."""
        if self.gram_column:
            ngrams = ngram_set(self.gram_column, self.gram_length)
            blocks = transform(ngrams, lambda ngram: xxhash64(*self.keys, ngram))
        else:
            blocks = array(xxhash64(*self.keys))
        keys_not_null = " AND ".join(
            ["true", *(f"{key} IS NOT NULL" for key in self.keys)]
        )
        return when(expr(keys_not_null), blocks)


CANDIDATE_RULES = (
    BlockingRule(("title",)),
    BlockingRule(("authors",)),
    BlockingRule(("pub_year",)),
    BlockingRule(("pub_year", "title")),
    BlockingRule(("pub_year", "authors")),
    BlockingRule(("pub_year", "venue")),
    BlockingRule(("pub_year", "first_surname")),
    BlockingRule(("pub_year", "last_surname")),
    BlockingRule(("first_surname", "last_surname")),
    BlockingRule(("pub_year",), "authors", 10),
    BlockingRule(("pub_year",), "title", 16),
    BlockingRule((), "title", 28),
)


def learn_blocking_rules(
    left: DataFrame,
    right: DataFrame,
    labels: DataFrame,
    rules: Sequence[BlockingRule] = CANDIDATE_RULES,
    target_recall: float = 0.97,
    held_out_share: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Select rules until ``target_recall`` is met and return one row each, in selection order.

    True pairs are determined by majority vote of their labels. The default target is below 1 to
    allow for label noise. ``comparisons`` counts a pair once per shared block;
    ``total_comparisons``, ``reduction`` and both recalls are cumulative over the selected rules.
    """
    papers = union_sides(left, right)
    costs, (train_coverage, held_out_coverage), total_pairs = run_concurrently(
        lambda: _count_comparisons(papers, rules),
        lambda: _compute_coverage(
            papers, labels, rules, is_held_out(held_out_share, seed)
        ),
        lambda: left.count() * right.count(),
    )
    selected_ids = _greedy_set_cover(
        lambda ids: _compute_recall(train_coverage, ids), costs, target_recall
    )
    rows = []
    for step, rule_id in enumerate(selected_ids, 1):
        total_cost = sum(costs[i] for i in selected_ids[:step])
        recalls = (
            _compute_recall(cov, selected_ids[:step])
            for cov in (train_coverage, held_out_coverage)
        )
        reduction = max(0.0, 1 - total_cost / total_pairs)
        rows.append(
            (step, str(rules[rule_id]), costs[rule_id], total_cost, reduction, *recalls)
        )
    schema = (
        "step INT, rule STRING, comparisons BIGINT, total_comparisons BIGINT, reduction DOUBLE,"
        " training_recall DOUBLE, held_out_recall DOUBLE"
    )
    return create_local_df(left.sparkSession, rows, schema)


def _assign_blocks(
    rows: DataFrame, rules: Sequence[BlockingRule], *keep: str
) -> DataFrame:
    """Explode deduplicated ``rows`` into one ``*keep, rule, block`` row per rule and block."""
    first_author = substring_index("authors", ",", 1)
    normalized_cols = {
        name: normalize_text(name) for name in ("title", "authors", "venue")
    }
    normalized_cols["first_surname"] = substring_index(
        normalize_text(first_author), " ", -1
    )
    normalized_cols["last_surname"] = substring_index(
        normalized_cols["authors"], " ", -1
    )
    rule_blocks = posexplode(array(*(rule.blocks() for rule in rules))).alias(
        "rule", "blocks"
    )
    return (
        rows.withColumns(
            {name: empty_to_null(text) for name, text in normalized_cols.items()}
        )
        .select(*keep, rule_blocks)
        .select(*keep, "rule", explode("blocks").alias("block"))
    )


def _count_comparisons(
    papers: DataFrame, rules: Sequence[BlockingRule]
) -> dict[int, int]:
    """Count the comparisons each rule would generate, keyed by rule index."""
    max_length = greatest(*map(length, ("title", "authors", "venue")), lit(0))
    max_blocks = len(rules) + sum(bool(rule.gram_column) for rule in rules) * max_length
    # Each row explodes into roughly 100 blocks, so size both shuffle stages for that row count.
    num_partitions = get_partition_count(
        papers.sparkSession, papers.agg(total(max_blocks)).first()[0]
    )
    rows = in_lots(papers.groupBy("side", *PAPER_FIELDS).count(), num_partitions)
    pairs_per_block = (
        _assign_blocks(rows, rules, "lot", "side", "count")
        .groupBy("lot", "rule", "block")
        .agg(
            total("count", is_left()).alias("lefts"),
            total("count", ~is_left()).alias("rights"),
        )
        .repartition(num_partitions, "rule", "block")
        .groupBy("rule", "block")
        .agg(expr("sum(lefts) * sum(rights) AS pairs"))
    )
    return dict(pairs_per_block.groupBy("rule").sum("pairs").collect())


def _compute_coverage(
    papers: DataFrame,
    labels: DataFrame,
    rules: Sequence[BlockingRule],
    held_out: Column,
) -> tuple[dict[frozenset, int], dict[frozenset, int]]:
    """Count true pairs by the set of rules covering them, for the training and held-out splits."""
    support = avg(col("is_match").cast("int")).alias("support")
    true_pairs = labels.groupBy(*PAIR_KEY).agg(support).filter("support > 0.5")
    rows = materialize(listed_papers(papers, true_pairs))
    for side, row_counts in zip(
        SIDES, split_sides(rows.groupBy(*PAPER_KEY).count()), strict=True
    ):
        true_pairs = true_pairs.join(prefix_columns(row_counts, side), f"{side}_id")
    # Expand the paper with fewer rows into blocks, then semi-join against the other paper's blocks.
    left, right = (f"struct('{side}' AS side, {side}_id AS paper_id)" for side in SIDES)
    true_pairs = materialize(
        true_pairs.selectExpr(
            *PAIR_KEY,
            f"if(left_count <= right_count, {left}, {right}) AS paper",
            f"if(left_count <= right_count, {right}, {left}) AS partner",
        )
    )
    rows = spread(rows, *rows.columns).withColumn("paper", struct(*PAPER_KEY))
    blocks = _assign_blocks(rows, rules, "paper").hint("merge")
    covering_rules = (
        true_pairs.join(blocks, "paper")
        .join(
            blocks.withColumnRenamed("paper", "partner"),
            ["block", "rule", "partner"],
            "semi",
        )
        .groupBy(*PAIR_KEY)
        .agg(sort_array(collect_set("rule")).alias("rules"))
    )
    # The collected result has at most two rows per subset of the rules.
    counts = (
        true_pairs.join(covering_rules, list(PAIR_KEY), "left")
        .groupBy(held_out, "rules")
        .count()
    )
    coverage = {}, {}
    for in_held_out, rule_ids, pair_count in counts.collect():
        coverage[in_held_out][frozenset(rule_ids or ())] = pair_count
    return coverage


def _compute_recall(
    coverage: Mapping[frozenset, int], selected_ids: Sequence[int]
) -> float:
    covered = sum(
        count
        for rule_ids, count in coverage.items()
        if not rule_ids.isdisjoint(selected_ids)
    )
    return covered / max(sum(coverage.values()), 1)


def _greedy_set_cover(
    recall: Callable[[Sequence[int]], float],
    costs: Mapping[int, int],
    target_recall: float,
) -> list[int]:
    """Greedily add the rule with the best recall gain per comparison, then prune redundant ones."""
    selected_ids: list[int] = []
    while (current_recall := recall(selected_ids)) < target_recall:
        gains = {
            i: (recall([*selected_ids, i]) - current_recall) / max(costs[i], 1)
            for i in sorted(costs)
        }
        if not any(gains.values()):
            break
        selected_ids.append(max(gains, key=gains.get))
    for rule_id in sorted(selected_ids, key=costs.get, reverse=True):
        remaining_ids = [i for i in selected_ids if i != rule_id]
        if recall(remaining_ids) >= min(target_recall, recall(selected_ids)):
            selected_ids = remaining_ids
    return selected_ids
