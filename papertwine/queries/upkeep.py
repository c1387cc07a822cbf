"""Maintenance queries: dump validation, catalog writes and incremental change feed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertwine.plans.catalog import StoredCatalog
from papertwine.plans.incremental import (
    StoredEntities,
    StoredMatches,
    entity_changes,
    match_changes,
)
from papertwine.plans.preparation import check_dumps, store_selection
from papertwine.runtime import new_work_dir
from papertwine.sources.datasets import read_catalogs, read_table
from papertwine.sources.lines import archived_lines


def validate_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that parsing would drop or alter per dump file, and write the dropped ones."""
    lines = archived_lines(read_table(spark, data_dir, "dump_lines"))
    return check_dumps(lines, new_work_dir(spark, "dropped-records")).rows


def filter_papers_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the VLDB and SIGMOD papers published from 1995 to 2004 to a table."""
    return store_selection(
        *read_catalogs(spark, data_dir), new_work_dir(spark, "selected")
    ).rows


def upsert_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogs, upsert the change feed into them, and return the resulting table."""
    catalog = StoredCatalog(spark, new_work_dir(spark, "catalog"))
    catalog.create(*read_catalogs(spark, data_dir))
    catalog.merge(read_table(spark, data_dir, "paper_feed"))
    return catalog.papers()


def incremental_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matches, apply the change feed, and return each id pair's change status."""
    match_store = StoredMatches(spark, new_work_dir(spark, "matches"))
    match_store.create(*read_catalogs(spark, data_dir))
    previous_matches = match_store.matches.read()
    match_store.update(read_table(spark, data_dir, "paper_feed"))
    return match_changes(previous_matches, match_store.matches.read())


def incremental_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entities, apply the change feed, and return new or reassigned papers."""
    entity_store = StoredEntities(spark, new_work_dir(spark, "entities"))
    entity_store.create(*read_catalogs(spark, data_dir))
    previous_assignment = entity_store.assignment.read()
    entity_store.update(read_table(spark, data_dir, "paper_feed"))
    return entity_changes(previous_assignment, entity_store.assignment.read())
