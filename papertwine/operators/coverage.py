"""Match reports for two sources: coverage, unmatched papers, duplicates and venue mappings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from papertwine.functions.numbers import safe_divide, total
from papertwine.operators.arrivals import link_incoming_texts
from papertwine.operators.cohorts import STAND_IN_COLUMNS, id_pairs, stand_ins
from papertwine.operators.matching import (
    EDIT_RULE,
    MatchRule,
    match_rows,
    prepare_search_inputs,
)
from papertwine.operators.sides import is_left, other_side, split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.spanning import spanning_links, stream_links
from papertwine.operators.text_join import (
    linked_texts,
    expand_to_row_pairs_by_digest,
    search_texts,
)
from papertwine.runtime import parallel_map, materialize, union_all
from papertwine.schema import PAIR_KEY, PAPER_KEY


def mark_linked(papers: DataFrame, rule: MatchRule = EDIT_RULE) -> DataFrame:
    """Flag matched rows of the unioned ``papers``, returning ``side, paper_id, *keys, linked``."""
    linked = linked_texts(spanning_links(*split_sides(papers), rule), rule.keys)
    texts = rule.texts(papers, *PAPER_KEY)
    flagged = lookup_join(
        texts, linked.withColumn("linked", lit(True)), linked.columns, "left"
    )
    return flagged.select(
        *PAPER_KEY, *rule.keys, col("linked").isNotNull().alias("linked")
    )


def unmatched_papers(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return ``side, paper_id, reason`` for unmatched papers under a rule that blocks by year.

    The reason is ``no_year``, ``no_block`` (the other source has none of the paper's years) or
    ``below_threshold``.
    """
    papers = union_sides(left, right)
    other_blocks = papers.select(
        other_side().alias("side"), "pub_year", lit(1).alias("block")
    )
    reason = (
        when(count("pub_year") == 0, "no_year")
        .when(count("block") == 0, "no_block")
        .otherwise("below_threshold")
    )
    return (
        lookup_join(
            mark_linked(papers, rule),
            other_blocks.distinct(),
            ["side", "pub_year"],
            "left",
        )
        .groupBy(*PAPER_KEY)
        .agg(bool_or("linked").alias("linked"), reason.alias("reason"))
        .filter("NOT linked")
        .drop("linked")
    )


def count_matches(
    left: DataFrame, right: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return ``metric, threshold, matches`` per rule, counting row pairs without expanding them."""

    def count_for_rule(rule: MatchRule) -> DataFrame:
        *texts, metric = prepare_search_inputs(left, right, rule)
        return stream_links(*texts, rule.keys, metric, rule.threshold).select(
            lit(str(rule.metric)).alias("metric"),
            lit(float(rule.threshold)).alias("threshold"),
            total(col("left_copies") * col("right_copies")).alias("matches"),
        )

    return union_all(parallel_map(count_for_rule, rules))


def suggest_years(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return ``side, paper_id, suggested_year, similarity`` for papers excluded by year blocking.

    A paper with no year on any row gets the year of the most similar dated row in the other
    source. Ties are broken by the earliest year.
    """
    rule = replace(rule, block_on=(), require_equal=())
    papers = union_sides(left, right)
    dated = papers.filter("pub_year IS NOT NULL")
    undated = papers.filter("pub_year IS NULL")
    undated = materialize(
        lookup_join(undated, dated.select(*PAPER_KEY).distinct(), PAPER_KEY, "anti")
    )
    years = (
        rule.texts(dated, "side", "pub_year")
        .groupBy(other_side().alias("side"), col("text").alias("standing_text"))
        .agg(F.min("pub_year").alias("pub_year"))
    )
    best_match_per_text = (
        lookup_join(
            link_incoming_texts(dated, undated, rule), years, ["side", "standing_text"]
        )
        .groupBy("side", col("arrival_text").alias("text"))
        .agg(expr("min(struct(-similarity AS cost, pub_year)) AS best"))
    )
    return (
        lookup_join(
            rule.texts(undated, *PAPER_KEY), best_match_per_text, ["side", "text"]
        )
        .groupBy(*PAPER_KEY)
        .agg(F.min("best").alias("best"))
        .selectExpr(
            *PAPER_KEY, "best.pub_year AS suggested_year", "-best.cost AS similarity"
        )
    )


def coverage_by_block(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return each side's id count and match rate, and the matched id pair count, per block."""
    keys = rule.keys
    papers = stand_ins(union_sides(left, right), rule.input_columns)
    pairs = match_rows(*split_sides(papers), rule, keep=STAND_IN_COLUMNS)
    unpivot_expr = (
        "stack(2, 'left', left_id, left_cohort_size, right_cohort_size,"
        " 'right', right_id, right_cohort_size, left_cohort_size)"
        " AS (side, paper_id, cohort_size, partners)"
    )
    matched = pairs.drop("similarity").distinct().select(*keys, expr(unpivot_expr))
    all_ids = papers.select(
        *keys, "side", *STAND_IN_COLUMNS, lit(0).alias("partners")
    ).dropna()
    cohort_size = col("cohort_size")
    has_match = col("partners") > 0
    return (
        matched.unionByName(all_ids)
        .groupBy(*keys, "side", *STAND_IN_COLUMNS)
        .agg(F.sum("partners").alias("partners"))
        .groupBy(*keys)
        .agg(
            total(cohort_size, is_left()).alias("left_ids"),
            total(cohort_size, ~is_left()).alias("right_ids"),
            total(cohort_size * col("partners"), is_left()).alias("matched_pairs"),
            total(cohort_size, is_left() & has_match).alias("left_matched"),
            total(cohort_size, ~is_left() & has_match).alias("right_matched"),
        )
        .withColumn("left_coverage", safe_divide(col("left_matched"), col("left_ids")))
        .withColumn(
            "right_coverage", safe_divide(col("right_matched"), col("right_ids"))
        )
    )


def duplicates_within(papers: DataFrame, rule: MatchRule = EDIT_RULE) -> DataFrame:
    """Match different ids within each source, as ``side, first_id, second_id, similarity``."""
    rule = replace(rule, block_on=("side", *rule.block_on))
    texts, _, metric = prepare_search_inputs(papers, papers, rule)
    # The self-join returns each link in both directions and links each text to itself. Keep one
    # direction, and keep self-links only for texts with multiple rows.
    links = materialize(
        search_texts(texts, texts, rule.keys, metric, rule.threshold)
        .withColumn("is_own", expr("left_text_id = right_text_id"))
        .filter("if(is_own, left_copies > 1, left_text < right_text)")
    )
    rows = rule.texts(papers, "paper_id")
    first = least(*PAIR_KEY).alias("first_id")
    second = greatest(*PAIR_KEY).alias("second_id")
    return (
        expand_to_row_pairs_by_digest(links, rows, rows, rule.keys, repeats=False)
        .filter("if(is_own, left_id < right_id, left_id != right_id)")
        .groupBy("side", first, second)
        .agg(F.max("similarity").alias("similarity"))
    )


def venue_crosswalk(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Count matches per venue pair and flag the most frequent right venue for each left venue."""
    columns = list(dict.fromkeys([*rule.input_columns, "venue"]))
    papers = stand_ins(union_sides(left, right).filter("venue != ''"), columns)
    pairs = match_rows(*split_sides(papers), rule, keep=[*STAND_IN_COLUMNS, "venue"])
    venue_window = Window.partitionBy("left_venue")
    rank_window = venue_window.orderBy(desc("pairs"), "right_venue")
    return (
        pairs.select(
            "left_venue", "right_venue", *PAIR_KEY, id_pairs().alias("id_pairs")
        )
        .distinct()
        .groupBy("left_venue", "right_venue")
        .agg(F.sum("id_pairs").alias("pairs"))
        .withColumn("share", col("pairs") / F.sum("pairs").over(venue_window))
        .withColumn("preferred", row_number().over(rank_window) == 1)
    )
