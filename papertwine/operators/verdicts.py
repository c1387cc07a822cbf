"""Override matcher results with manual review verdicts on pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from papertwine.functions.text import digest
from papertwine.operators.arrivals import add_side_columns, match_incoming_rows
from papertwine.operators.entities import assign_entities, link_edges, paper_nodes
from papertwine.operators.matching import EDIT_RULE, MatchRule, with_fitted_metric
from papertwine.operators.sides import split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.spanning import links_outside_crowds, spanning_links
from papertwine.operators.text_join import expand_to_row_pairs
from papertwine.runtime import materialize, run_concurrently, union_all
from papertwine.schema import PAIR_KEY, PAPER_KEY, SIDES

_EDGE_COLUMNS = ["left_node", "right_node"]


def tally_verdicts(left: DataFrame, right: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each pair's ``outcome`` to ``labels``.

    The outcome is ``unknown_paper`` if either paper is missing. Otherwise it is ``confirmed``,
    ``rejected`` or ``tied`` by majority vote, or ``undecided`` if all the pair's verdicts are null.
    """
    vote_margin = F.sum(col("is_match").cast("int") * 2 - 1).alias("lead")
    pairs = labels.groupBy(*PAIR_KEY).agg(vote_margin)
    for side, papers in zip(SIDES, (left, right), strict=True):
        known_ids = papers.selectExpr(
            f"paper_id AS {side}_id", f"true AS {side}_known"
        ).distinct()
        pairs = lookup_join(pairs, known_ids, [f"{side}_id"], "left")
    outcome = expr("""CASE
        WHEN left_known IS NULL OR right_known IS NULL THEN 'unknown_paper'
        WHEN lead > 0 THEN 'confirmed' WHEN lead < 0 THEN 'rejected' WHEN lead = 0 THEN 'tied'
        ELSE 'undecided' END""")
    return lookup_join(
        labels, pairs.select(*PAIR_KEY, outcome.alias("outcome")), PAIR_KEY
    )


def assign_corrected_entities(
    left: DataFrame, right: DataFrame, verdicts: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return ``side, paper_id, entity_id, entity_size, disputed`` given the tallied ``verdicts``.

    Links are all non-rejected matches plus all confirmed pairs. An entity is disputed if other
    links still connect a rejected pair. Papers with identical text share a node as usual, except
    that a paper in a rejected pair gets its own node, so that only the rejected link is removed.
    """
    rule = with_fitted_metric(rule, left, right)
    confirmed, rejected = (
        verdicts.filter(col("outcome") == outcome).select(*PAIR_KEY).distinct()
        for outcome in ("confirmed", "rejected")
    )
    paper_node = digest(*PAPER_KEY)
    rejected_papers = _pairs_to_papers(rejected).withColumn("is_apart", lit(True))
    texts = paper_nodes(union_sides(left, right), rule).withColumnRenamed(
        "node", "text_node"
    )
    papers = materialize(
        lookup_join(texts, rejected_papers, PAPER_KEY, "left").withColumn(
            "node", when(col("is_apart"), paper_node).otherwise(col("text_node"))
        )
    )
    nodes = papers.drop("paper_id").distinct()
    links, dense_clusters = links_outside_crowds(left, right, rule)
    links = link_edges(links, rule.keys, "left_copies", "right_copies")
    links = links.withColumnsRenamed(
        {f"{side}_node": f"{side}_text_node" for side in SIDES}
    )
    matches = expand_to_row_pairs(links, *split_sides(nodes), [], ["text_node"]).select(
        _EDGE_COLUMNS
    )
    if dense_clusters is not None:
        matches = matches.unionByName(
            _build_dense_cluster_edges(dense_clusters, nodes, rule)
        )
    edges = matches.join(
        _pairs_to_edges(rejected), _EDGE_COLUMNS, "left_anti"
    ).unionByName(_pairs_to_edges(confirmed))
    members = papers.select(*PAPER_KEY, "node").unionByName(
        _pairs_to_papers(confirmed).withColumn("node", paper_node)
    )
    return _with_disputed_flag(
        materialize(assign_entities(members, materialize(edges))), rejected
    )


def _build_dense_cluster_edges(
    dense_clusters: DataFrame, nodes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Per cluster, build all edges of papers in rejected pairs, and spanning edges for the rest."""
    texts = dense_clusters.withColumn("text_node", digest("side", *rule.keys, "text"))
    members = materialize(texts.join(nodes, ["side", "text_node"]))
    cluster_rule = MatchRule(
        rule.metric, rule.threshold, ("text",), (*rule.keys, "crowd_id"), ()
    )

    def build_spanning_edges() -> DataFrame:
        links = spanning_links(
            *split_sides(members.filter("is_apart IS NULL")), cluster_rule
        )
        return link_edges(links, rule.keys).select(_EDGE_COLUMNS)

    def build_rejected_paper_edges() -> DataFrame:
        pairs = match_incoming_rows(
            members, members.filter("is_apart"), cluster_rule, ["node"]
        )
        return add_side_columns(pairs, "node").select(_EDGE_COLUMNS)

    return union_all(run_concurrently(build_spanning_edges, build_rejected_paper_edges))


def _pairs_to_papers(pairs: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'left', left_id, 'right', right_id) AS (side, paper_id)"
    return pairs.selectExpr(unpivot_expr).distinct()


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select([digest(lit(side), f"{side}_id") for side in SIDES]).toDF(
        *_EDGE_COLUMNS
    )


def _with_disputed_flag(entities: DataFrame, rejected: DataFrame) -> DataFrame:
    left_entities, right_entities = split_sides(entities.drop("entity_size"))
    disputed = (
        rejected.join(left_entities.withColumnRenamed("paper_id", "left_id"), "left_id")
        .join(
            right_entities.withColumnRenamed("paper_id", "right_id"),
            ["right_id", "entity_id"],
        )
        .selectExpr("entity_id", "true AS disputed")
        .distinct()
    )
    flagged = lookup_join(entities, disputed, ["entity_id"], "left").fillna(
        False, "disputed"
    )
    return flagged.select(*entities.columns, "disputed")
