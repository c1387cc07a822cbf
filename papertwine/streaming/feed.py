"""Streaming jobs that maintain aggregate tables over the delivery feed.

None of these jobs uses a watermark, because late deliveries must not be dropped. Their state
grows with the feed; on a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros, xxhash64

from papertwine.functions.text import digest
from papertwine.functions.times import to_microseconds, utc_date
from papertwine.operators.matching import EDIT_RULE
from papertwine.operators.sides import count_sides
from papertwine.operators.tfidf import TfidfModel, count_terms
from papertwine.plans.catalog import VERSIONED_PAPERS_SCHEMA, latest_versions
from papertwine.runtime import materialize
from papertwine.schema import PAPER_KEY
from papertwine.sources.clustered import ClusteredTable
from papertwine.sources.store import Table
from papertwine.streaming.job import StreamJob


class LatestPapersJob(StreamJob):
    """Upserts the latest version of each delivered paper into ``papers``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.papers = Table(
            spark, f"{folder}/papers", PAPER_KEY, VERSIONED_PAPERS_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return latest_versions(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        self.papers.upsert(batch)

    def result(self) -> DataFrame:
        return self.papers.read()


class BlockGrowthJob(StreamJob):
    """Counts deliveries and late deliveries per UTC change date and publication year block."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self.late_after = late_after
        schema = (
            "change_day DATE, pub_year INT,"
            " left_deliveries BIGINT, right_deliveries BIGINT, late_deliveries BIGINT"
        )
        self.counts = Table(
            spark, f"{folder}/counts", ("change_day", "pub_year"), schema
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        delay_us = unix_micros("received_at") - unix_micros("changed_at")
        is_late = delay_us > to_microseconds(self.late_after)
        return (
            stream.filter("pub_year IS NOT NULL")
            .withColumns({"change_day": utc_date("changed_at"), "is_late": is_late})
            .select("delivery_id", "side", "change_day", "pub_year", "is_late")
            .dropDuplicates(["delivery_id"])
            .groupBy("change_day", "pub_year")
            .agg(
                *count_sides("deliveries"), count_if("is_late").alias("late_deliveries")
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class IncrementalTfidfJob(StreamJob):
    """Incrementally updates TF-IDF term counts to match a full fit on all texts seen so far.

    Only document frequencies are stored. Each new text changes every IDF, so IDF is computed at
    read time, and a micro-batch reads and writes only the texts and terms it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = ClusteredTable(
            spark,
            f"{folder}/counts",
            ["term"],
            "term STRING, df BIGINT",
            hashed=xxhash64("term"),
        )
        self.corpus = ClusteredTable(
            spark, f"{folder}/corpus", schema="digest BINARY", hashed=xxhash64("digest")
        )

    def seed(self, papers: DataFrame) -> None:
        """Initialize the corpus from the texts of ``papers`` if it does not already exist."""
        if not self.corpus.exists():
            texts = materialize(self.transform(papers).distinct())
            self.counts.replace(count_terms(texts))
            self.corpus.replace(texts.select("digest"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(EDIT_RULE.text()).withColumn("digest", digest("text"))

    def write(self, batch: DataFrame, label: str) -> None:
        texts = materialize(batch.distinct())
        new_texts = materialize(
            texts.join(self.corpus.fetch(texts), "digest", "left_anti")
        )
        new_counts = materialize(count_terms(new_texts))
        old_counts = self.counts.fetch(new_counts)
        # Write the corpus last so that a retry after a partial write sees the same texts as new.
        totals = (
            old_counts.unionByName(new_counts)
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        self.counts.upsert(totals, label=label)
        self.corpus.append(new_texts.select("digest"), label)

    def model(self) -> TfidfModel:
        """Return the TF-IDF model for the current corpus."""
        return TfidfModel.from_counts(self.counts.read())

    def result(self) -> DataFrame:
        return self.model().vocabulary
