"""Incrementally update stored matches and entities as the catalogs change."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from papertwine.operators.arrivals import PaperIndex, add_side_columns
from papertwine.operators.entities import resolve_entities
from papertwine.operators.matching import (
    EDIT_RULE,
    MatchRule,
    max_similarity_per_pair,
    match_ids,
)
from papertwine.operators.sides import split_sides, union_sides
from papertwine.operators.skew import lookup_join
from papertwine.plans.catalog import VERSIONED_PAPERS_SCHEMA, StoredCatalog
from papertwine.runtime import has_rows, materialize, run_concurrently, union_all
from papertwine.schema import PAIR_KEY, PAPER_COLUMNS, PAPER_KEY, SIDES
from papertwine.sources.clustered import ClusteredTable
from papertwine.sources.store import Table


class CatalogView(ABC):
    """An incrementally maintained materialized view over the catalogs.

    An update first stages its changes, then updates the signature index and the view, and commits
    the catalog last. If it is interrupted, the changes stay pending and the next update completes
    them. Cost scales with the size of the changes: existing rows are fetched, never shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: MatchRule = EDIT_RULE
    ) -> None:
        self.rule = rule
        self.index = PaperIndex(spark, f"{folder}/index", rule)
        self.catalog = StoredCatalog(spark, f"{folder}/catalog")
        self._pending = Table(
            spark, f"{folder}/pending", schema=VERSIONED_PAPERS_SCHEMA
        )

    def create(self, left: DataFrame, right: DataFrame) -> None:
        """Compute and store the view for two catalogs, unless it already exists."""
        if not self.catalog.table.exists():
            papers = union_sides(left, right)
            run_concurrently(
                lambda: self._build(left, right), lambda: self.index.replace(papers)
            )
            self.catalog.create(left, right)

    def update(self, deliveries: DataFrame) -> None:
        """Merge ``deliveries``. Nothing is written if the catalog is already up to date."""
        pending = self._pending.read()
        changes = self.catalog.changes(
            deliveries.select(pending.columns).unionByName(pending)
        )
        if not has_rows(changes):
            return
        self._pending.replace(changes.drop("outcome"))
        changed_papers = changes.select("side", *PAPER_COLUMNS)
        self.index.upsert(changed_papers)
        self._follow(changed_papers)
        self.catalog.table.upsert(changes)

    @abstractmethod
    def _build(self, left: DataFrame, right: DataFrame) -> None:
        """Build and store the view from the full catalogs."""

    @abstractmethod
    def _follow(self, changed_papers: DataFrame) -> None:
        """Refresh the view after ``changed_papers`` have been upserted into the index."""


class StoredMatches(CatalogView):
    """The ``matches`` table of ``left_id, right_id, similarity``, with lookups by either id."""

    def __init__(
        self, spark: SparkSession, folder: str, rule: MatchRule = EDIT_RULE
    ) -> None:
        super().__init__(spark, folder, rule)
        schema = "left_id STRING, right_id STRING, similarity DOUBLE"
        left_hash, right_hash = map(xxhash64, PAIR_KEY)
        self.matches = ClusteredTable(
            spark,
            f"{folder}/matches",
            PAIR_KEY,
            schema,
            hashed=left_hash,
            also_hashed=right_hash,
        )

    def _build(self, left: DataFrame, right: DataFrame) -> None:
        self.matches.replace(match_ids(left, right, self.rule))

    def _follow(self, changed_papers: DataFrame) -> None:
        left_ids, right_ids = (
            changed_papers.filter(col("side") == side).selectExpr(
                f"paper_id AS {side}_id"
            )
            for side in SIDES
        )
        new_matches, *stored_matches = run_concurrently(
            lambda: max_similarity_per_pair(
                add_side_columns(self.index.match(changed_papers), "id")
            ),
            lambda: _fetch_exact(self.matches.fetch, left_ids),
            lambda: _fetch_exact(self.matches.fetch_by_other, right_ids),
        )
        changes = materialize(
            match_changes(union_all(stored_matches).distinct(), new_matches)
        )
        self.matches.upsert(
            changes.filter("outcome IN ('added', 'rescored')").selectExpr(
                *PAIR_KEY, "new_similarity AS similarity"
            ),
            deleted=changes.filter("outcome = 'removed'"),
        )


class StoredEntities(CatalogView):
    """The ``assignment`` table of ``side, paper_id, entity_id``, with lookups by paper or entity.

    An entity can split only if it contains a changed paper, and merge only with one containing a
    match candidate of a changed paper. Only those are re-resolved, so no links need to be stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: MatchRule = EDIT_RULE
    ) -> None:
        super().__init__(spark, folder, rule)
        schema = "side STRING, paper_id STRING, entity_id STRING"
        self.assignment = ClusteredTable(
            spark,
            f"{folder}/assignment",
            PAPER_KEY,
            schema,
            hashed=xxhash64(*PAPER_KEY),
            also_hashed=xxhash64("entity_id"),
        )

    def _build(self, left: DataFrame, right: DataFrame) -> None:
        self.assignment.replace(
            resolve_entities(left, right, self.rule).drop("entity_size")
        )

    def _follow(self, changed_papers: DataFrame) -> None:
        join_key, table = list(PAPER_KEY), self.assignment
        affected_keys = changed_papers.select(join_key).union(
            self.index.near(changed_papers).select(join_key)
        )
        entity_ids = materialize(
            _fetch_exact(table.fetch, affected_keys).select("entity_id").distinct()
        )
        members = materialize(_fetch_exact(table.fetch_by_other, entity_ids))
        unchanged = members.join(changed_papers, join_key, "left_anti")
        existing_papers = self.catalog.table.fetch(unchanged).join(
            unchanged, join_key, "left_semi"
        )
        papers = materialize(
            existing_papers.select(changed_papers.columns).unionByName(changed_papers)
        )
        resolved = resolve_entities(*split_sides(papers), self.rule).drop("entity_size")
        self.assignment.upsert(resolved.join(members, resolved.columns, "left_anti"))


def _fetch_exact(fetch: Callable[[DataFrame], DataFrame], keys: DataFrame) -> DataFrame:
    """Fetch the stored rows matching ``keys``, filtering out hash collisions."""
    fetched = fetch(keys)
    return lookup_join(fetched, keys, keys.columns, "left_semi").select(fetched.columns)


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two match tables, returning each id pair's old and new similarity and ``outcome``."""
    old = col("old_similarity")
    new = col("new_similarity")
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "rescored")
        .otherwise("kept")
    )
    return (
        before.withColumnRenamed("similarity", "old_similarity")
        .join(
            after.withColumnRenamed("similarity", "new_similarity"),
            list(PAIR_KEY),
            "full",
        )
        .withColumn("outcome", outcome)
    )


def entity_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return new or reassigned papers with their old and new entity ids."""
    return (
        before.withColumnRenamed("entity_id", "old_entity_id")
        .join(
            after.withColumnRenamed("entity_id", "new_entity_id"),
            list(PAPER_KEY),
            "right",
        )
        .filter("NOT old_entity_id <=> new_entity_id")
    )
