"""Entity resolution: cluster papers into the connected components of the match graph.

Nodes are the distinct texts of each side rather than papers, so exact duplicates form one node
regardless of how many ids they have. A paper belongs to the component of its linked texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from papertwine.functions.numbers import total
from papertwine.functions.text import digest, empty_to_null
from papertwine.operators.cohorts import id_pairs, stand_ins
from papertwine.operators.components import connected_components
from papertwine.operators.evaluation import with_scores
from papertwine.operators.matching import EDIT_RULE, MatchRule, with_fitted_metric
from papertwine.operators.sides import count_sides, split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.spanning import spanning_links, stream_links
from papertwine.operators.text_join import expand_to_row_pairs
from papertwine.runtime import parallel_map, materialize
from papertwine.schema import PAIR_KEY, PAPER_KEY, SIDES

_TEXT_FIELDS = ("title", "authors", "venue")


def paper_label() -> Column:
    """Build the ``side:paper_id`` label. The smallest label in an entity is the entity's id."""
    return concat_ws(":", *PAPER_KEY)


def paper_nodes(papers: DataFrame, rule: MatchRule) -> DataFrame:
    """Return ``side, paper_id, node`` for each row of the unioned ``papers``."""
    node = digest("side", *rule.keys, "text")
    return rule.texts(papers, *PAPER_KEY).select(*PAPER_KEY, node.alias("node"))


def link_edges(links: DataFrame, keys: Sequence[str], *keep: str) -> DataFrame:
    """Convert text links to graph edges: ``left_node, right_node, similarity, *keep``."""
    nodes = [
        digest(lit(side), *keys, f"{side}_text").alias(f"{side}_node") for side in SIDES
    ]
    return links.select(*nodes, "similarity", *keep)


def filter_edges_by_members(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``edges`` with both endpoints in ``members``."""
    nodes = members.select("node").distinct()
    for endpoint in ("left_node", "right_node"):
        edges = lookup_join(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    return edges


def assign_entities(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``side, paper_id, entity_id, entity_size`` from :func:`paper_nodes` and edges."""
    singletons = members.select(
        *PAPER_KEY, paper_label().alias("entity_id"), expr("1L entity_size")
    )
    # An entity's id is at most any member's label and its size is at least one, so the singleton
    # defaults never override a linked entity.
    return (
        _assign_linked_entities(members, edges)
        .unionByName(singletons)
        .groupBy(*PAPER_KEY)
        .agg(
            F.min("entity_id").alias("entity_id"),
            F.max("entity_size").alias("entity_size"),
        )
    )


def _assign_linked_entities(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign entities as in :func:`assign_entities`, but only to linked papers."""
    edges = edges.selectExpr("left_node AS a", "right_node AS b")
    endpoints = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    linked = materialize(
        lookup_join(members, endpoints, ["node"], "left_semi").distinct()
    )
    # Add edges between a paper's linked texts so that they fall in the same component.
    min_nodes = linked.groupBy(*PAPER_KEY).agg(
        F.min("node").alias("b"), count("*").alias("texts")
    )
    paper_edges = lookup_join(
        linked, min_nodes.filter("texts > 1"), PAPER_KEY
    ).selectExpr("node AS a", "b")
    components = connected_components(materialize(edges.unionByName(paper_edges)))
    by_paper = linked.join(components, "node").groupBy(*PAPER_KEY)
    return with_group_id_and_size(
        by_paper.agg(F.max("component").alias("group")), "entity"
    )


def with_group_id_and_size(papers: DataFrame, prefix: str) -> DataFrame:
    """Replace ``group`` with ``<prefix>_id`` and ``<prefix>_size``; nulls become singletons."""
    label = paper_label()
    papers = materialize(papers.withColumn("group", coalesce(F.hex("group"), label)))
    groups = papers.groupBy("group").agg(
        F.min(label).alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return lookup_join(papers, groups, ["group"]).drop("group")


def resolve_entities(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return ``side, paper_id, entity_id, entity_size`` for every paper, matched or not."""
    edges = link_edges(spanning_links(left, right, rule), rule.keys)
    return assign_entities(paper_nodes(union_sides(left, right), rule), edges)


def merge_catalogs(papers: DataFrame, entities: DataFrame) -> DataFrame:
    """Build one record per entity from each field's mode, breaking ties by the smallest value.

    Nulls and empty strings are ignored. Rows are counted per value first, so an entity of any
    size needs only two partial aggregations. Most entities have at most two rows, whose values
    can only agree or tie, so they use the minimum without counting.
    """
    join_keys = list(PAPER_KEY)
    by_entity = papers.join(entities, join_keys).groupBy("entity_id")
    values = {name: empty_to_null(name) for name in _TEXT_FIELDS} | {
        "pub_year": col("pub_year")
    }
    min_values = by_entity.agg(
        *(F.min(value).alias(name) for name, value in values.items())
    )
    large_entities = lookup_join(
        entities, by_entity.count().filter("count > 2"), ["entity_id"], "left_semi"
    )
    modes = _elect_values(papers.join(materialize(large_entities), join_keys))
    modes = modes.select("entity_id", struct(*values).alias("elected"))
    fields = (coalesce(f"elected.{name}", name).alias(name) for name in values)
    return (
        entities.groupBy("entity_id")
        .agg(*count_sides("members"))
        .join(modes, "entity_id", "left")
        .join(min_values, "entity_id", "left")
        .select("entity_id", *fields, "left_members", "right_members")
    )


def _elect_values(rows: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(4, 'title', title, NULL, 'authors', authors, NULL, 'venue', venue, NULL,"
        " 'pub_year', NULL, pub_year) AS (field, text, number)"
    )

    def aggregate_mode(field: str, value_col: str) -> Column:
        most_frequent = F.min(
            when(col("field") == field, struct(-col("count"), value_col))
        )
        return most_frequent[value_col].alias(field)

    return (
        rows.selectExpr("entity_id", unpivot_expr)
        .filter("text != '' OR number IS NOT NULL")
        .groupBy("entity_id", "field", "text", "number")
        .count()
        .groupBy("entity_id")
        .agg(
            *(aggregate_mode(field, "text") for field in _TEXT_FIELDS),
            aggregate_mode("pub_year", "number"),
        )
    )


def audit_entities(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE, min_size: int = 3
) -> DataFrame:
    """Report members, links, density and weakest link per entity of at least ``min_size`` papers.

    Low density indicates an entity that is connected only through transitive matches.
    """
    rule = with_fitted_metric(rule, left, right)
    papers = union_sides(left, right)
    edges = link_edges(spanning_links(left, right, rule), rule.keys)
    entities = _assign_linked_entities(paper_nodes(papers, rule), edges)
    large_entities = materialize(entities.filter(col("entity_size") >= min_size))
    link_stats = _aggregate_link_stats(
        papers.join(large_entities, list(PAPER_KEY)), rule
    )
    member_counts = large_entities.groupBy("entity_id").agg(*count_sides("members"))
    return member_counts.join(link_stats, "entity_id").selectExpr(
        "* EXCEPT (weakest_link)",
        "links / (left_members * right_members) AS density",
        "weakest_link",
    )


def _aggregate_link_stats(members: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the matched id pair count and lowest similarity per entity in unioned ``members``.

    For single-text papers, each text link represents a known number of id pairs and is aggregated
    in the stage that scores it. A multi-text paper may link to the same paper more than once, so
    only the links of those texts are retained and expanded to id pairs for deduplication.
    """
    join_keys = [*rule.keys, "entity_id"]
    texts = rule.texts(members, *PAPER_KEY, "entity_id").dropna()
    representatives = stand_ins(texts, [*join_keys, "text"])
    single_text_flags = representatives.groupBy(*PAPER_KEY).agg(
        (count("*") == 1).alias("is_single")
    )
    representatives = materialize(
        lookup_join(representatives, single_text_flags, PAPER_KEY).drop("cohort")
    )
    text_counts = representatives.groupBy("side", *join_keys, "text").agg(
        total("cohort_size", col("is_single")).alias("singles"),
        count_if(~col("is_single")).alias("others"),
    )
    text_cols = ("text", "singles", "others")
    links = stream_links(
        *split_sides(text_counts), join_keys, rule.metric, rule.threshold, text_cols
    )
    link_fields = "left_text, right_text, left_others + 1 AS left_copies, right_others + 1 AS right_copies"
    single_text_pairs = col("left_singles") * col("right_singles")
    aggregated = materialize(
        links.withColumn(
            "kept", expr(f"if(left_others + right_others > 0, ({link_fields}), NULL)")
        )
        .groupBy(*join_keys, "kept")
        .agg(
            F.sum(single_text_pairs).alias("links"),
            F.min("similarity").alias("similarity"),
        )
    )
    multi_text_links = aggregated.filter("kept IS NOT NULL").select(
        *join_keys, "kept.*", "similarity"
    )
    multi_text_pairs = (
        expand_to_row_pairs(multi_text_links, *split_sides(representatives), join_keys)
        .filter("NOT (left_is_single AND right_is_single)")
        .groupBy("entity_id", *PAIR_KEY)
        .agg(F.max(id_pairs()).alias("links"), F.max("similarity").alias("similarity"))
    )
    return (
        multi_text_pairs.unionByName(
            aggregated.filter("links > 0"), allowMissingColumns=True
        )
        .groupBy("entity_id")
        .agg(F.sum("links").alias("links"), F.min("similarity").alias("weakest_link"))
    )


def evaluate_clusterings(
    left: DataFrame, right: DataFrame, baseline: MatchRule, comparison: MatchRule
) -> DataFrame:
    """Return one row of pairwise metrics comparing the entities produced by two rules.

    A cluster with ``l`` left and ``r`` right papers contains ``l * r`` pairs. True positives are
    the pairs within the intersections of both rules' entities, so pairs are never enumerated.
    """
    expected, predicted = parallel_map(
        lambda rule: resolve_entities(left, right, rule), [baseline, comparison]
    )
    assignments = expected.selectExpr(*PAPER_KEY, "entity_id AS expected").join(
        predicted.selectExpr(*PAPER_KEY, "entity_id AS found"), list(PAPER_KEY)
    )
    groups = (
        assignments.groupingSets(
            [["expected"], ["found"], ["expected", "found"]], "expected", "found"
        )
        .agg(*count_sides("members"))
        .withColumn("pairs", col("left_members") * col("right_members"))
    )
    true_positives = total(
        "pairs", col("expected").isNotNull() & col("found").isNotNull()
    )
    counts = groups.agg(
        true_positives.alias("tp"),
        (total("pairs", col("expected").isNull()) - true_positives).alias("fp"),
        (total("pairs", col("found").isNull()) - true_positives).alias("fn"),
    )
    return with_scores(counts)
