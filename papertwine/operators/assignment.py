"""Greedy one-to-one assignment of papers, highest similarity first.

The result equals that of a sequential scan over all id pairs, ordered by similarity, left id and
right id. It is computed in parallel passes, each of which accepts the pairs that no earlier pair
in that order can displace. Passes operate on texts and their queues of unassigned ids, which avoids
a cross join between groups of duplicates. After each pass, the remaining graph is split into
connected components. Those within the size limit are distributed across tasks and scanned locally;
larger ones go through further passes, with no iteration limit.

Dense clusters of near-duplicates are not expanded into all their links either. While one remains,
the threshold is lowered in steps from the highest similarity, and assigned papers are removed
after each step. Only papers connected to a dense cluster are searched repeatedly.
"""

from __future__ import annotations

import heapq
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from papertwine.functions.numbers import total
from papertwine.functions.text import digest
from papertwine.operators.entities import (
    assign_entities,
    filter_edges_by_members,
    link_edges,
    paper_nodes,
)
from papertwine.operators.matching import (
    EDIT_RULE,
    MatchRule,
    match_texts,
    with_fitted_metric,
)
from papertwine.operators.ranking import top_n_per_group, with_positions
from papertwine.operators.sides import split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.spanning import is_crowded, links_outside_crowds
from papertwine.runtime import (
    has_rows,
    materialize,
    get_parallelism,
    union_all,
    materialize_iteration,
)
from papertwine.schema import PAPER_KEY

# Maximum size (unassigned ids plus edges) of a component that is scanned in a single task.
MAX_COMPONENT_ROWS = 500_000
# Threshold decrement per iteration when matching near-duplicates.
THRESHOLD_STEP = 0.02

LINKS_SCHEMA = "left_id STRING, right_id STRING, similarity DOUBLE"


def one_to_one(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule = EDIT_RULE,
    max_tangle_rows: int = MAX_COMPONENT_ROWS,
) -> DataFrame:
    """Return ``left_id, right_id, similarity``, with each id appearing at most once per side."""
    rule = with_fitted_metric(rule, left, right)
    papers = union_sides(left, right)
    if rule.threshold == 1 or not is_crowded(left, right, rule):
        return _assign_pairs(papers, rule, max_tangle_rows)
    assigned, papers = _assign_outside_dense_clusters(papers, rule, max_tangle_rows)
    if papers is None:
        return assigned
    accepted, threshold = [assigned], 1.0
    while threshold > rule.threshold and is_crowded(*split_sides(papers), rule):
        stricter_rule = replace(rule, threshold=threshold)
        accepted.append(_assign_pairs(papers, stricter_rule, max_tangle_rows))
        papers = materialize_iteration(_filter_unassigned(papers, accepted[-1]))
        threshold = round(threshold - THRESHOLD_STEP, 9)
    return union_all([*accepted, _assign_pairs(papers, rule, max_tangle_rows)])


def _assign_outside_dense_clusters(
    papers: DataFrame, rule: MatchRule, max_tangle_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs for entities with no dense cluster, and the remaining papers, if any."""
    links, dense_clusters = links_outside_crowds(*split_sides(papers), rule)
    nodes = paper_nodes(papers, rule)
    edges = link_edges(links, rule.keys)
    if dense_clusters is None:
        return _assign_pairs_from_edges(nodes, edges, max_tangle_rows), None
    nodes = materialize_iteration(
        nodes.join(assign_entities(nodes, edges), list(PAPER_KEY))
    )
    dense_nodes = dense_clusters.select(
        digest("side", *rule.keys, "text").alias("node")
    )
    deferred = nodes.join(dense_nodes, "node", "left_semi").selectExpr(
        "entity_id", "true AS waits"
    )
    nodes = materialize_iteration(
        lookup_join(nodes, deferred.distinct(), ["entity_id"], "left")
    )
    ready_nodes = nodes.where("waits IS NULL").select(*PAPER_KEY, "node")
    assigned = _assign_pairs_from_edges(
        ready_nodes, filter_edges_by_members(edges, ready_nodes), max_tangle_rows
    )
    return assigned, materialize_iteration(
        papers.join(nodes.where("waits"), list(PAPER_KEY), "left_semi")
    )


def _assign_pairs(
    papers: DataFrame, rule: MatchRule, max_tangle_rows: int
) -> DataFrame:
    edges = link_edges(match_texts(*split_sides(papers), rule), rule.keys)
    return _assign_pairs_from_edges(paper_nodes(papers, rule), edges, max_tangle_rows)


def _assign_pairs_from_edges(
    nodes: DataFrame, edges: DataFrame, max_tangle_rows: int
) -> DataFrame:
    edges = materialize(edges)
    unassigned = materialize(_filter_with_edges(nodes, edges).distinct())
    accepted = []
    while True:
        accepted.append(
            materialize_iteration(_find_mutual_best_pairs(unassigned, edges))
        )
        unassigned = materialize_iteration(_filter_unassigned(unassigned, accepted[-1]))
        edges = materialize_iteration(filter_edges_by_members(edges, unassigned))
        if max_tangle_rows and has_rows(edges):
            assigned, unassigned, edges = _assign_small_components(
                _filter_with_edges(unassigned, edges), edges, max_tangle_rows
            )
            accepted.append(assigned)
        if not has_rows(edges):
            return union_all(accepted)


def _filter_unassigned(papers: DataFrame, accepted: DataFrame) -> DataFrame:
    assigned_ids_sql = (
        "stack(2, 'left', left_id, 'right', right_id) AS (side, paper_id)"
    )
    return papers.join(
        accepted.selectExpr(assigned_ids_sql), list(PAPER_KEY), "left_anti"
    )


def _filter_with_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(left_node, right_node)) AS node"
    ).distinct()
    return lookup_join(nodes, endpoints, ["node"], "left_semi")


def _top_two_offers(unassigned: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each unassigned paper's best (``node, partner, cost``) and ``second`` best candidate.

    The candidate from a linked text is the ``head`` of its queue (its smallest unassigned id), and
    ``cost`` is the negated similarity.
    """
    heads = unassigned.groupBy("node").agg(F.min("paper_id")).toDF("partner", "head")
    bidirectional_sql = (
        "stack(2, left_node, right_node, right_node, left_node) AS (node, partner)"
    )
    candidates = lookup_join(
        edges.selectExpr(bidirectional_sql, "-similarity AS cost"), heads, ["partner"]
    )
    candidates = top_n_per_group(
        candidates, ["node"], ["cost", "head", "partner"], 2
    ).drop("place")
    # Two papers can share several edges. Break ties by smallest left node so both pick the same one.
    left_node = expr("if(side = 'left', node, partner)")
    order_by = ["cost", "head", left_node, "partner", "node"]
    return (
        top_n_per_group(
            lookup_join(unassigned, candidates, ["node"]), PAPER_KEY, order_by, 2
        )
        .groupBy(*PAPER_KEY)
        .agg(
            expr("min_by(struct(node, partner, cost), place) AS best"),
            expr("max(if(place = 2, struct(cost, head), NULL)) AS second"),
        )
        .select(*PAPER_KEY, "best.*", "second")
    )


def _find_mutual_best_pairs(unassigned: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair the ids of mutually best-matching texts by queue position.

    A pair is accepted if neither paper's second-best candidate ranks ahead of it, and if all
    earlier pairs in the two queues are accepted too.
    """
    queues = with_positions(unassigned, ["node"], ["paper_id"], lit(1))
    queues = materialize(
        queues.join(_top_two_offers(unassigned, edges), [*PAPER_KEY, "node"], "left")
    )
    right_queues = queues.where("side = 'right' AND partner IS NOT NULL").selectExpr(
        "partner AS node",
        "node AS partner",
        "position",
        "paper_id right_id",
        "second right_second",
    )
    pairs = queues.where("side = 'left'").join(
        right_queues, ["node", "partner", "position"], "left"
    )
    is_mutual_best = expr(
        "right_id IS NOT NULL"
        " AND coalesce(struct(cost, right_id AS head) <= second, true)"
        " AND coalesce(struct(cost, paper_id AS head) <= right_second, true)"
    )
    cutoffs = (
        pairs.where(~is_mutual_best)
        .groupBy("node")
        .agg(F.min("position").alias("stop"))
    )
    return (
        lookup_join(pairs, cutoffs, ["node"], "left")
        .where("stop IS NULL OR position < stop")
        .selectExpr("paper_id AS left_id", "right_id", "-cost AS similarity")
    )


def _assign_small_components(
    unassigned: DataFrame, edges: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the pairs for components of up to ``max_rows``, and the remaining papers and edges."""
    unassigned = materialize(
        unassigned.join(assign_entities(unassigned, edges), list(PAPER_KEY)).drop(
            "entity_size"
        )
    )
    nodes = unassigned.selectExpr("node AS left_node", "entity_id").distinct()
    edges = lookup_join(edges, nodes, ["left_node"])
    sizes = (
        unassigned.select("entity_id")
        .union(edges.select("entity_id"))
        .groupBy("entity_id")
        .count()
    )
    small_components = materialize(sizes.where(col("count") <= max_rows))
    num_buckets = (
        get_parallelism(unassigned.sparkSession)
        + small_components.agg(total("count")).first()[0] // max_rows
    )
    small_components = small_components.select(
        "entity_id", pmod(xxhash64("entity_id"), lit(num_buckets)).alias("lot")
    )
    bucketed = [
        materialize_iteration(df.join(small_components, "entity_id", "left"))
        for df in (unassigned, edges)
    ]
    assigned = materialize_iteration(
        _assign_greedily(*(df.dropna(subset="lot") for df in bucketed))
    )
    return assigned, *(
        df.where("lot IS NULL").drop("entity_id", "lot") for df in bucketed
    )


def _assign_greedily(unassigned: DataFrame, edges: DataFrame) -> DataFrame:
    """Greedily match each bucket (``lot``), with one heap entry per edge for its queue heads."""

    def assign_bucket(papers: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        sorted_papers = papers.sort_values("paper_id", ascending=False)
        queues = (
            sorted_papers.groupby("node", sort=False)["paper_id"].agg(list).to_dict()
        )
        assigned_left = set()
        assigned_right = set()
        accepted = []

        def peek_unassigned(node: bytes, assigned_ids: set[str]) -> str | None:
            queue = queues[node]
            while queue and queue[-1] in assigned_ids:
                queue.pop()
            return queue[-1] if queue else None

        heap = [
            (
                -link.similarity,
                queues[link.left_node][-1],
                queues[link.right_node][-1],
                link,
            )
            for link in links.itertuples()
        ]
        heapq.heapify(heap)
        while heap:
            cost, *queued_pair, link = heapq.heappop(heap)
            pair = [
                peek_unassigned(link.left_node, assigned_left),
                peek_unassigned(link.right_node, assigned_right),
            ]
            if None in pair:
                continue
            if pair == queued_pair:
                accepted.append((*pair, link.similarity))
                assigned_left.add(pair[0])
                assigned_right.add(pair[1])
            heapq.heappush(heap, (cost, *pair, link))
        return pd.DataFrame(accepted, columns=["left_id", "right_id", "similarity"])

    return (
        unassigned.groupBy("lot")
        .cogroup(edges.groupBy("lot"))
        .applyInPandas(assign_bucket, LINKS_SCHEMA)
    )
