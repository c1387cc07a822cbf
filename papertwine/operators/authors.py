"""Author name disambiguation.

A *mention* is a name on a paper, and its *key* is its initial and its last word, without accents.
Mentions with the same key resolve to one person if their papers are the same, are linked, or share
a co-author key. This merges "Z. Muller" with "Zoë Müller" while keeping different
people with the same name separate.

Paper pairs are never enumerated. Papers with the same keys form one *team*. All teams that share
two keys are connected to one representative team, and linked papers are connected through their
texts. In a dense cluster of near-duplicates, texts that share a key get only spanning links.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from papertwine.functions.numbers import total, uniform_hash
from papertwine.functions.text import split_author_names, digest, strip_accents
from papertwine.operators.components import connected_components
from papertwine.operators.entities import link_edges
from papertwine.operators.matching import EDIT_RULE, MatchRule, with_fitted_metric
from papertwine.operators.sides import require_columns, split_sides, union_sides
from papertwine.operators.skew import (
    count_rows_per_key,
    lookup_join,
    plan_tiles,
    tiled_join,
)
from papertwine.operators.spanning import links_outside_crowds, spanning_links
from papertwine.operators.text_join import LOAD_SAMPLING
from papertwine.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    union_all,
    get_partition_count,
)
from papertwine.schema import PAPER_KEY, SIDES

# Co-author pairs shared by at least this many sampled teams are salted to avoid partition skew.
FREQUENT_SAMPLES = 100

_COAUTHOR_PAIR_KEY = ["key", "other"]


def name_keys(names: Column) -> Column:
    """Return each name's initial and last word, with accents stripped and ASCII lowercased."""

    def abbreviate_name(name: Column) -> Column:
        return concat_ws(" ", F.left(name, lit(1)), substring_index(name, " ", -1))

    # Names contain no commas, so join a paper's names and strip their accents in a single call.
    unaccented = strip_accents(array_join(transform(names, abbreviate_name), ","))
    return split(
        translate(unaccented, string.ascii_uppercase, string.ascii_lowercase), ","
    )


def resolve_authors(
    left: DataFrame, right: DataFrame, rule: MatchRule = EDIT_RULE
) -> DataFrame:
    """Return ``side, paper_id, author_name, person_id, mentions`` for every mention.

    ``person_id`` is the person's smallest ``side:paper_id:author_name``, and ``mentions`` is their
    mention count.
    """
    papers = materialize(_with_team_hashes(union_sides(left, right), rule))

    def compute_match_edges() -> DataFrame:
        fitted_rule = with_fitted_metric(rule, left, right)
        return _build_match_edges(
            papers, *links_outside_crowds(left, right, fitted_rule), fitted_rule
        )

    edges = union_all(
        run_concurrently(compute_match_edges, lambda: _build_coauthor_edges(papers))
    )
    components = connected_components(materialize(edges))
    mention_cols = inline(arrays_zip("names", "keys")).alias("author_name", "key")
    resolved_mentions = materialize(
        papers.select(*PAPER_KEY, "team", mention_cols)
        .withColumn("node", _node("team"))
        .join(components, "node", "left")
        .select(
            *PAPER_KEY, "author_name", coalesce("component", "node").alias("person")
        )
    )
    mention_id = concat_ws(":", *PAPER_KEY, "author_name")
    persons = resolved_mentions.groupBy("person").agg(
        F.min(mention_id).alias("person_id"), count("*").alias("mentions")
    )
    return lookup_join(resolved_mentions, persons, ["person"]).drop("person")


def _node(owner_col: str) -> Column:
    """Return the graph node id for ``key`` within the team or text in ``owner_col``."""
    return digest(F.hex(owner_col), "key")


def _explode_name_keys() -> Column:
    return explode(array_distinct("keys")).alias("key")


def _with_team_hashes(rows: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each paper that has author ``names``, with its ``keys``, text ``nodes`` and ``team``.

    ``team`` is a 128-bit hash of the paper's name keys. Each single-author paper is its own team.
    """
    require_columns(rows, [*rule.input_columns, *PAPER_KEY, "authors"])
    node = digest("side", *rule.keys, rule.text()).alias("node")
    names = split_author_names(array_join(collect_set("authors"), ","))
    keys = sort_array(array_distinct("keys"))
    team = when(size(keys) > 1, digest(array_join(keys, ","))).otherwise(
        digest(*PAPER_KEY)
    )
    return (
        rows.select(*PAPER_KEY, "authors", node)
        .groupBy(*PAPER_KEY)
        .agg(names.alias("names"), collect_set("node").alias("nodes"))
        .filter("size(names) > 0")
        .withColumn("keys", name_keys(col("names")))
        .withColumn("team", team)
    )


def _build_coauthor_edges(papers: DataFrame) -> DataFrame:
    teams = papers.select("team", sort_array(array_distinct("keys")).alias("keys"))
    members = (
        teams.filter("size(keys) > 1").distinct().select("team", _explode_name_keys())
    )
    repeated_keys = members.groupBy("key").count().filter("count > 1")
    members = materialize(lookup_join(members, repeated_keys, ["key"], "left_semi"))
    team_sizes = materialize(
        count_rows_per_key(members, ["team"], count("*"), count("*"))
    )
    tile_plan = plan_tiles(team_sizes)
    num_pairs = team_sizes.agg(total(expr("left * (left - 1) DIV 2"))).first()[0]

    def build_coauthor_pairs(team_members: DataFrame) -> DataFrame:
        coauthors = team_members.withColumnRenamed("key", "other")
        return tiled_join(
            team_members, coauthors, ["team"], tile_plan, rows_repeat=False
        ).filter("key < other")

    # Any team with both keys can be the representative, so hot pairs take theirs from a sample.
    sampled_pairs = build_coauthor_pairs(
        members.filter(uniform_hash(0, "team") < 1 / LOAD_SAMPLING)
    )
    hot_pairs = sampled_pairs.groupBy(_COAUTHOR_PAIR_KEY).agg(
        F.min("team").alias("drawn"), count("*").alias("n")
    )
    hot_pairs = materialize(hot_pairs.filter(col("n") >= FREQUENT_SAMPLES).drop("n"))
    min_team = F.min("team").over(Window.partitionBy(*_COAUTHOR_PAIR_KEY, "lane"))
    return (
        build_coauthor_pairs(members)
        .join(broadcast_if_small(hot_pairs), _COAUTHOR_PAIR_KEY, "left")
        .withColumn("lane", expr("if(drawn IS NULL, 0, hash(team))"))
        .repartition(
            get_partition_count(papers.sparkSession, num_pairs),
            *_COAUTHOR_PAIR_KEY,
            "lane",
        )
        .withColumn("first", coalesce("drawn", min_team))
        .filter("team != first")
        .select("team", "first", explode(array(*_COAUTHOR_PAIR_KEY)).alias("key"))
        .distinct()
        .select(_node("team").alias("a"), _node("first").alias("b"))
    )


def _drop_intra_team_edges(papers: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop edges whose papers all belong to one team, since they are already connected."""
    for side, side_papers in zip(SIDES, split_sides(papers), strict=True):
        texts = side_papers.select(
            explode("nodes").alias(f"{side}_node"), "team"
        ).groupBy(f"{side}_node")
        unique_team = expr(f"if(min(team) = max(team), min(team), NULL) AS {side}_team")
        edges = lookup_join(edges, texts.agg(unique_team), [f"{side}_node"])
    return edges.filter("(left_team = right_team) IS NOT TRUE").select(
        "left_node", "right_node"
    )


def _build_match_edges(
    papers: DataFrame,
    links: DataFrame,
    dense_clusters: DataFrame | None,
    rule: MatchRule,
) -> DataFrame:
    edges = materialize(_drop_intra_team_edges(papers, link_edges(links, rule.keys)))
    endpoints = edges.selectExpr("explode(array(left_node, right_node)) AS node")
    if dense_clusters is not None:
        dense_clusters = dense_clusters.withColumn(
            "node", digest("side", *rule.keys, "text")
        )
        endpoints = endpoints.union(dense_clusters.select("node"))
    texts = papers.select(explode("nodes").alias("node"), "team", "keys")
    texts = lookup_join(texts, endpoints.distinct(), ["node"], "left_semi")
    node_keys = materialize(texts.select("node", _explode_name_keys(), "team"))
    key_links = _build_links_by_name_key(
        edges, dense_clusters, node_keys.select("node", "key").distinct(), rule
    )
    text_edges = materialize(
        key_links.select(_node("left_node"), _node("right_node")).toDF("a", "b")
    )
    linked_nodes = text_edges.selectExpr("explode(array(a, b)) AS b").distinct()
    team_text_edges = node_keys.select(
        _node("team").alias("a"), _node("node").alias("b")
    )
    return text_edges.unionByName(
        lookup_join(team_text_edges, linked_nodes, ["b"], "left_semi")
    )


def _build_links_by_name_key(
    edges: DataFrame,
    dense_clusters: DataFrame | None,
    node_keys: DataFrame,
    rule: MatchRule,
) -> DataFrame:
    """Return ``left_node, right_node, key`` links that preserve connectivity for each name key."""
    key_links = lookup_join(edges, node_keys.toDF("left_node", "key"), ["left_node"])
    key_links = lookup_join(
        key_links,
        node_keys.toDF("right_node", "key"),
        ["right_node", "key"],
        "left_semi",
    )
    if dense_clusters is None:
        return key_links
    # Block on the name key, since a path through a text without it does not connect its mentions.
    key_rule = MatchRule(
        rule.metric, rule.threshold, ("text",), (*rule.keys, "crowd_id", "key"), ()
    )
    cluster_links = spanning_links(
        *split_sides(materialize(dense_clusters.join(node_keys, "node"))), key_rule
    )
    return key_links.unionByName(
        link_edges(cluster_links, rule.keys, "key").drop("similarity")
    )
