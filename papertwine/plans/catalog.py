"""Store both catalogs in one table, kept up to date by a feed of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, xxhash64

from papertwine.operators.sides import union_sides
from papertwine.runtime import has_rows, materialize
from papertwine.schema import PAPER_COLUMNS, PAPER_FIELDS, PAPER_KEY, PAPERS_SCHEMA
from papertwine.sources.clustered import ClusteredTable

VERSION_COLUMNS = ("changed_at", "delivery_id")
VERSIONED_PAPERS_SCHEMA = (
    f"side STRING, {PAPERS_SCHEMA}, changed_at TIMESTAMP, delivery_id BIGINT"
)


def version() -> Column:
    """Return the sort key for a paper's deliveries: change timestamp, then delivery id."""
    return struct(*VERSION_COLUMNS)


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each paper. Supports batch and streaming DataFrames."""
    latest = max_by(struct(*PAPER_FIELDS, *VERSION_COLUMNS), version())
    return (
        deliveries.groupBy(*PAPER_KEY)
        .agg(latest.alias("newest"))
        .select(*PAPER_KEY, "newest.*")
    )


class StoredCatalog:
    """The papers of both sides, each with the version of its latest upsert, if any.

    A delivery is applied only if it is newer than the stored version. Replayed and stale
    deliveries are therefore no-ops, and batches may be merged in any order. ``outcome``
    records a row's status relative to the initial load: kept, updated or inserted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{VERSIONED_PAPERS_SCHEMA}, outcome STRING"
        self.table = ClusteredTable(
            spark, path, PAPER_KEY, schema, hashed=xxhash64(*PAPER_KEY)
        )

    def create(self, left: DataFrame, right: DataFrame) -> None:
        """Write the two catalogs, unless the table already exists."""
        if not self.table.exists():
            null_version_exprs = (
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS delivery_id",
            )
            papers = union_sides(left, right)
            self.table.replace(
                papers.selectExpr(
                    "side", *PAPER_COLUMNS, *null_version_exprs, "'kept' AS outcome"
                )
            )

    def papers(self) -> DataFrame:
        """Return ``side``, the paper columns and ``outcome`` for every stored row."""
        return self.table.read().drop(*VERSION_COLUMNS)

    def changes(self, deliveries: DataFrame) -> DataFrame:
        """Return the rows that merging ``deliveries`` would upsert."""
        incoming = materialize(latest_versions(deliveries))
        stored = (
            self.table.fetch(incoming)
            .groupBy(*PAPER_KEY)
            .agg(F.max(version()).alias("stored"), F.max("outcome").alias("outcome"))
        )
        return materialize(
            incoming.join(stored, list(PAPER_KEY), "left")
            .filter(col("stored.changed_at").isNull() | (version() > col("stored")))
            .withColumn(
                "outcome", expr("if(outcome != 'inserted', 'updated', 'inserted')")
            )
            .drop("stored")
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each paper's latest delivery, replacing all its rows. Only changes are written."""
        changes = self.changes(deliveries)
        if has_rows(changes):
            self.table.upsert(changes)
