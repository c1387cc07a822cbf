"""Jobs that write resolved entities and derived tables to a caller-specified folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, explode

from papertwine.functions.numbers import meets_threshold
from papertwine.operators.entities import merge_catalogs, resolve_entities
from papertwine.operators.matching import EDIT_RULE, MatchRule
from papertwine.operators.scoring import score_pairs
from papertwine.operators.sides import is_left, split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.operators.verdicts import assign_corrected_entities, tally_verdicts
from papertwine.plans.result import JobResult, finish_job
from papertwine.runtime import materialize, run_concurrently
from papertwine.schema import PAIR_KEY, PAPER_KEY
from papertwine.sources.dumps import read_dumps
from papertwine.sources.store import Table


def store_merged_catalog(
    left: DataFrame, right: DataFrame, output: str, rule: MatchRule = EDIT_RULE
) -> JobResult:
    """Write one record per entity to ``catalog``, and each paper's entity to ``mapping``."""
    mapping = _write_and_reload(
        resolve_entities(left, right, rule).drop("entity_size"), output, "mapping"
    )
    catalog = _write_and_reload(
        merge_catalogs(union_sides(left, right), mapping), output, "catalog"
    )
    return finish_job(
        "merge",
        catalog,
        papers=mapping.count(),
        entities=catalog.count(),
        output=output,
    )


def apply_verdicts(
    left: DataFrame,
    right: DataFrame,
    labels: DataFrame,
    output: str,
    rule: MatchRule = EDIT_RULE,
) -> JobResult:
    """Write the entities as corrected by ``labels`` to ``assignment``.

    Labels that reference an unknown paper or a tied pair are written to ``quarantine`` with that
    ``reason``. The job statistics count the links that verdicts added and removed.
    """
    verdicts = materialize(tally_verdicts(left, right, labels))
    invalid_labels = verdicts.filter("outcome IN ('unknown_paper', 'tied')")
    quarantine = _write_and_reload(
        invalid_labels.withColumnRenamed("outcome", "reason"), output, "quarantine"
    )

    def count_overrides() -> dict:
        pairs = verdicts.select(*PAIR_KEY, "outcome").distinct()
        scores = score_pairs(pairs, left, right, {"similarity": rule.metric}, rule)
        is_match = meets_threshold(col("similarity"), rule.threshold)
        outcome = col("outcome")
        counts = pairs.join(scores, list(PAIR_KEY)).agg(
            count_if(~is_match & (outcome == "confirmed")).alias("links_added"),
            count_if(is_match & (outcome == "rejected")).alias("links_removed"),
        )
        return counts.first().asDict()

    entities, stats = run_concurrently(
        lambda: assign_corrected_entities(left, right, verdicts, rule), count_overrides
    )
    stats |= {"quarantined_labels": quarantine.count(), "output": output}
    return finish_job(
        "apply_verdicts", _write_and_reload(entities, output, "assignment"), **stats
    )


def merge_citation_graphs(
    spark: SparkSession,
    left_dumps: str,
    right_dumps: str,
    output: str,
    rule: MatchRule = EDIT_RULE,
    encoding: str = "UTF-8",
) -> JobResult:
    """Build one entity-level citation graph from both sources' blank-line-delimited dumps.

    Writes each paper's entity to ``mapping``, a row per citing/cited entity pair to ``graph``, and
    citations of ids missing from their source to ``quarantine``. The result counts, for every
    entity, the other entities that cite it, both overall and per source.
    """
    sides = (
        read_dumps(spark, path, encoding=encoding, citations=True)
        for path in (left_dumps, right_dumps)
    )
    papers = materialize(union_sides(*sides).filter("paper_id != ''"))
    entities = resolve_entities(*split_sides(papers), rule).drop("entity_size")
    mapping = _write_and_reload(entities, output, "mapping")
    citations = papers.select(
        *PAPER_KEY, explode("cited_ids").alias("cited_id")
    ).distinct()
    cited_entities = mapping.selectExpr(
        "side", "paper_id AS cited_id", "entity_id AS cited"
    )
    citations = materialize(
        lookup_join(citations, cited_entities, ["side", "cited_id"], "left")
    )
    dangling = citations.filter("cited IS NULL").select(*PAPER_KEY, "cited_id")
    edges = (
        lookup_join(
            citations, mapping.withColumnRenamed("entity_id", "citing"), PAPER_KEY
        )
        .filter("citing != cited")
        .groupBy("citing", "cited")
        .agg(bool_or(is_left()).alias("in_left"), bool_or(~is_left()).alias("in_right"))
    )
    graph = _write_and_reload(edges, output, "graph")
    quarantine = _write_and_reload(dangling, output, "quarantine")
    counts = (
        graph.withColumnRenamed("cited", "entity_id")
        .unionByName(mapping.select("entity_id"), allowMissingColumns=True)
        .groupBy("entity_id")
        .agg(
            count("citing").alias("cited_by"),
            count_if("in_left").alias("left_cited_by"),
            count_if("in_right").alias("right_cited_by"),
        )
    )
    stats = {"citations": graph.count(), "quarantined_citations": quarantine.count()}
    return finish_job("merge_citation_graphs", counts, **stats, output=output)


def _write_and_reload(df: DataFrame, output: str, name: str) -> DataFrame:
    table = Table(df.sparkSession, f"{output}/{name}")
    table.replace(df)
    return table.read()
