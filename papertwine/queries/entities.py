"""Entity resolution queries. An entity is a connected component of Levenshtein matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertwine.operators import authors, entities
from papertwine.operators.assignment import one_to_one
from papertwine.operators.matching import BASELINE_RULE, EDIT_RULE
from papertwine.operators.selection import filter_papers
from papertwine.operators.splitting import split_entities
from papertwine.plans.entities import apply_verdicts, store_merged_catalog
from papertwine.runtime import new_work_dir
from papertwine.sources.datasets import read_catalogs, read_table


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paper from both sources with its entity id and entity size."""
    return entities.resolve_entities(*read_catalogs(spark, data_dir))


def merged_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one merged record per entity, along with the paper-to-entity mapping."""
    output = output or new_work_dir(spark, "merged-catalog")
    return store_merged_catalog(*read_catalogs(spark, data_dir), output).rows


def apply_verdicts_to_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Override matches with pair labels and write the entities, flagging disputed ones."""
    output = output or new_work_dir(spark, "corrected-entities")
    labels = read_table(spark, data_dir, "pair_labels")
    return apply_verdicts(*read_catalogs(spark, data_dir), labels, output).rows


def resolve_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name on each paper to an author identity."""
    return authors.resolve_authors(*read_catalogs(spark, data_dir))


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the matches to a one-to-one assignment, highest similarity first."""
    return one_to_one(*read_catalogs(spark, data_dir))


def cluster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohesion metrics for each entity with more than two papers."""
    return entities.audit_entities(*read_catalogs(spark, data_dir))


def evaluate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Levenshtein clusters against baseline clusters on the selected papers."""
    left, right = map(filter_papers, read_catalogs(spark, data_dir))
    return entities.evaluate_clusterings(left, right, BASELINE_RULE, EDIT_RULE)


def split_chained_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paper with its entity and the subcluster that represents one publication."""
    return split_entities(*read_catalogs(spark, data_dir))
