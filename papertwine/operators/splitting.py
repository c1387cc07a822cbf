"""Split over-merged entities that represent more than one paper.

The transitive closure of matches over-merges in three ways, each of which is handled here:

* *Generic titles* ("Editorial") match across different papers. A title is generic if it is empty
  or recurs over several years under different authors; its links require a similar venue.
* *Numbered titles* ("Part 2", "II") are nearly identical. A link requires equal title numerals.
* *Chains* of near-duplicates connect dissimilar texts. Groups are built around *cores*, pairs of
  texts that are mutual best matches, and include only texts linked directly to a core.

In a dense cluster of near-duplicates, the neighbours of the strongest link need not be compared with
each other. Only links that cannot affect any group are skipped, so the result is unchanged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    countDistinct,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
    width_bucket,
)

from papertwine.functions.similarity import containment
from papertwine.functions.text import (
    digest,
    extract_numerals,
    normalize_text,
    token_set,
)
from papertwine.operators.entities import with_group_id_and_size, resolve_entities
from papertwine.operators.matching import (
    EDIT_RULE,
    MatchRule,
    match_texts,
    with_fitted_metric,
)
from papertwine.operators.sides import split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.spanning import crowd_texts, is_crowded, spanning_links
from papertwine.operators.text_join import expand_to_row_pairs
from papertwine.runtime import (
    broadcast_if_small,
    has_rows,
    materialize,
    spread,
    run_concurrently,
    union_all,
    materialize_iteration,
)
from papertwine.schema import PAPER_KEY

# A title is generic once it appears with this many distinct years and distinct author lists.
GENERIC_TITLE_MIN_COUNT = 3
# Two venue names match if they share more than this fraction of the shorter one's tokens.
VENUE_OVERLAP = 0.7
# Dense clusters are bucketed by their best known similarity into at most this many searches.
MAX_CORE_SEARCHES = 6

_ROUNDING_TOLERANCE = 1e-6


def split_entities(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Assign each paper to an entity and to a group within it that represents a single paper.

    Returns ``side, paper_id, entity_id, entity_size, group_id, group_size, was_split``.
    """
    rule = with_fitted_metric(rule, left, right)

    def build_groups() -> DataFrame:
        members = materialize(_build_node_features(union_sides(left, right), rule))
        node_groups = _assign_groups(members, rule)
        # A paper with several texts takes the group of its strongest link; it never merges groups.
        best_group = F.max(struct("similarity", "group"))["group"].alias("group")
        assignments = (
            members.join(node_groups, "node", "left")
            .groupBy(*PAPER_KEY)
            .agg(best_group)
        )
        return with_group_id_and_size(assignments, "group")

    entities, groups = run_concurrently(
        lambda: resolve_entities(left, right, rule), build_groups
    )
    return entities.join(groups, list(PAPER_KEY)).selectExpr(
        "*", "group_size < entity_size was_split"
    )


def _build_node_features(papers: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each distinct row's text, numerals, venue (generic titles only) and ``node`` id."""
    rows = spread(papers.distinct(), *papers.columns).withColumn(
        "plain_title", normalize_text("title")
    )
    rows = materialize(rows.fillna("", ["plain_title", "venue"]))
    generic_titles = (
        rows.groupBy("plain_title")
        .agg(least(countDistinct("pub_year"), countDistinct("authors")).alias("uses"))
        .filter(f"uses >= {GENERIC_TITLE_MIN_COUNT} OR plain_title = ''")
    )
    enriched = lookup_join(rows, generic_titles, ["plain_title"], "left").withColumns(
        {
            "numerals": extract_numerals("plain_title"),
            "stock_venue": when(col("uses").isNotNull(), normalize_text("venue")),
        }
    )
    texts = rule.texts(enriched, *PAPER_KEY, "numerals", "stock_venue")
    return texts.withColumn("node", digest(*texts.drop("paper_id").columns))


def _assign_groups(members: DataFrame, rule: MatchRule) -> DataFrame:
    """Return ``node, group, similarity`` for the members that have a trusted link."""
    rule = MatchRule(
        rule.metric, rule.threshold, ("text",), (*rule.keys, "numerals"), ()
    )
    sides = split_sides(members)
    cores = (
        _find_dense_cluster_cores(members, rule) if is_crowded(*sides, rule) else None
    )
    if cores is None:
        return _cluster_around_cores(
            _build_trusted_edges(match_texts(*sides, rule), members, rule)
        )
    return _cluster_around_cores(_find_sufficient_edges(cores, members, rule))


def _find_dense_cluster_cores(members: DataFrame, rule: MatchRule) -> DataFrame | None:
    """Return both ``node`` ids of each dense cluster's strongest trusted link; ``None`` if none."""
    links = spanning_links(*split_sides(members), rule)
    clusters = materialize(
        members.join(crowd_texts(links, rule.keys), ["side", *rule.keys, "text"])
    )

    def find_strongest_edges(links: DataFrame) -> DataFrame:
        edges = _build_trusted_edges(links, members, rule)
        cluster_edges = lookup_join(
            edges, clusters.select("node", "component").distinct(), ["node"]
        )
        return cluster_edges.groupBy("component").agg(
            expr("max(struct(rank, node, partner)) AS best")
        )

    # The best known similarity is a lower bound for the strongest link, and few links reach it.
    bounds = materialize(
        find_strongest_edges(links).select("component", "best.rank.similarity")
    )
    score_range = lit(rule.threshold - _ROUNDING_TOLERANCE), lit(
        1 + _ROUNDING_TOLERANCE
    )
    bounds = bounds.withColumn(
        "level", width_bucket("similarity", *score_range, lit(MAX_CORE_SEARCHES))
    )
    top_links = []
    for level, similarity in bounds.groupBy("level").agg(F.min("similarity")).collect():
        level_components = bounds.filter(col("level") == level)
        sides = split_sides(
            clusters.join(
                broadcast_if_small(level_components), "component", "left_semi"
            )
        )
        threshold = max(similarity - _ROUNDING_TOLERANCE, rule.threshold)
        top_links.append(match_texts(*sides, replace(rule, threshold=threshold)))
    if not top_links:
        return None
    endpoints = "explode(array(best.node, best.partner)) AS node"
    return materialize_iteration(
        find_strongest_edges(union_all(top_links)).selectExpr(endpoints)
    )


def _find_sufficient_edges(
    cores: DataFrame, members: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return a subset of the trusted edges that yields the same groups as the full set.

    Two texts that are both linked to one of the dense clusters' ``cores`` are absorbed by it, so
    any other core has an endpoint outside its neighbourhood. Whether that core survives depends
    only on the best links of that endpoint, of its neighbours and of their best matches. All edges
    are computed for those texts.
    """
    edges, unsearched = [], members

    def search_edges(nodes: DataFrame) -> None:
        nonlocal unsearched
        selected = materialize_iteration(unsearched.join(nodes, "node", "left_semi"))
        if not has_rows(selected):
            return
        remaining = materialize_iteration(unsearched.join(nodes, "node", "left_anti"))
        for left_df, right_df in ((selected, unsearched), (remaining, selected)):
            combined = left_df.filter("side = 'left'").unionByName(
                right_df.filter("side = 'right'")
            )
            edges.append(
                _build_trusted_edges(
                    match_texts(*split_sides(combined), rule), combined, rule
                )
            )
        unsearched = remaining

    def get_edges(nodes: DataFrame) -> DataFrame:
        return lookup_join(union_all(edges), nodes, ["node"], "left_semi")

    search_edges(cores)
    covered = union_all(edges).select("node").distinct()
    uncovered = materialize_iteration(members.select("node").subtract(covered))
    search_edges(uncovered)
    frontier = materialize_iteration(
        get_edges(uncovered).selectExpr("partner AS node").distinct()
    )
    search_edges(frontier)
    best_matches = (
        get_edges(frontier)
        .groupBy("node")
        .agg(max_by("partner", "rank").alias("partner"))
    )
    search_edges(best_matches.selectExpr("partner AS node").distinct())
    return materialize_iteration(union_all(edges))


def _build_trusted_edges(
    links: DataFrame, members: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``node, partner, rank`` in both directions for the links that pass the venue check."""
    pairs = expand_to_row_pairs(
        links, *split_sides(members.drop("paper_id").distinct()), rule.keys
    )
    venues = col("left_stock_venue"), col("right_stock_venue")
    venues_match = containment(*map(token_set, venues)) > VENUE_OVERLAP
    trusted = pairs.filter(venues[0].isNull() | venues[1].isNull() | venues_match)
    both_directions = (
        "stack(2, left_node, right_node, right_node, left_node) AS (node, partner)"
    )
    # Break ties by hash, so that a chain of equally similar links resolves in few iterations.
    link_id = "concat(left_node, right_node)"
    rank = f"struct(similarity, xxhash64({link_id}) AS lot, {link_id} AS link) AS rank"
    return materialize(trusted.selectExpr(both_directions, rank))


def _cluster_around_cores(edges: DataFrame) -> DataFrame:
    """Return ``node, group, similarity`` by iteratively extracting cores and their neighbours."""
    assignments = []
    while True:
        assignments.append(_assign_to_nearest_core(edges, _find_cores(edges)))
        for endpoint in ("node", "partner"):
            edges = edges.join(
                assignments[-1].selectExpr(f"node AS {endpoint}"), endpoint, "left_anti"
            )
        edges = materialize_iteration(edges)
        if not has_rows(edges):
            return union_all(assignments)


def _assign_to_nearest_core(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each node adjacent to any of the ``cores`` to the one it is most strongly linked to."""
    nearest = expr("max(struct(rank, core)) AS nearest")
    endpoints = cores.selectExpr("node AS partner", "core")
    joined = lookup_join(edges, endpoints, ["partner"]).groupBy("node").agg(nearest)
    assignments = joined.selectExpr(
        "node", "nearest.core.link `group`", "nearest.rank.similarity"
    )
    return materialize_iteration(assignments)


def _find_cores(edges: DataFrame) -> DataFrame:
    """Return ``node, core`` for both endpoints of each mutual best match.

    A core whose two texts are both linked to a stronger core represents the same paper and is
    absorbed. The strongest link overall is never absorbed, so every iteration makes progress.
    """
    mutual_best = materialize(
        edges.groupBy("node")
        .agg(F.max("rank").alias("core"))
        .groupBy("core")
        .agg(collect_list("node").alias("ends"))
        .filter("size(ends) = 2")
        .selectExpr("explode(ends) AS node", "core")
    )
    absorbed = (
        edges.join(mutual_best, "node")
        .join(mutual_best.toDF("partner", "stronger"), "partner")
        .filter("stronger > core")
        .groupBy("core", "stronger")
        .count()
        .filter("count = 2")
    )
    return mutual_best.join(absorbed, "core", "left_anti")
