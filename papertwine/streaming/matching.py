"""Streaming record linkage. Each micro-batch runs the same similarity join as the batch jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros

from papertwine.functions.times import to_microseconds
from papertwine.operators.arrivals import (
    PaperIndex,
    add_side_columns,
    match_incoming_rows,
)
from papertwine.operators.matching import EDIT_RULE, MatchRule, with_fitted_metric
from papertwine.operators.sides import is_left, union_sides
from papertwine.runtime import materialize
from papertwine.schema import FEED_SCHEMA, PAIR_KEY
from papertwine.sources.store import Table
from papertwine.streaming.job import StreamJob


class CatalogMatchingJob(StreamJob):
    """Links each delivery to the other source's catalog, which is indexed on the first run.

    A replayed delivery produces and upserts the same links, so the job needs no state about
    earlier deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        left: DataFrame,
        right: DataFrame,
        rule: MatchRule = EDIT_RULE,
    ) -> None:
        super().__init__(spark, folder)
        self._catalogs = PaperIndex(
            spark, f"{folder}/index", with_fitted_metric(rule, left, right)
        )
        if not self._catalogs.papers.exists():
            self._catalogs.replace(union_sides(left, right))
        schema = "delivery_id BIGINT, side STRING, paper_id STRING, matched_id STRING"
        key = ("delivery_id", "matched_id")
        self.links = Table(
            spark, f"{folder}/links", key, f"{schema}, similarity DOUBLE"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        links = (
            self._catalogs.match(materialize(batch), keep=["paper_id", "delivery_id"])
            .groupBy(
                col("arrival_delivery_id").alias("delivery_id"),
                "side",
                col("arrival_id").alias("paper_id"),
                col("standing_id").alias("matched_id"),
            )
            .agg(F.max("similarity").alias("similarity"))
        )
        self.links.upsert(links, label=label)

    def result(self) -> DataFrame:
        return self.links.read()


class FeedMatchingJob(StreamJob):
    """Links left and right deliveries whose ``received_at`` values differ by at most ``within``.

    The ``recent`` index retains deliveries that can still be matched and evicts the rest. The
    feed is expected in ``received_at`` order, and ``disorder`` sets the allowed lateness.
    A delivery that exceeds it is still matched, but its candidates may have been evicted. It is
    therefore also written to ``too_late``, where it can be counted and backfilled by a batch job.
    Equally late replays are written there too, as they cannot be told apart from late deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: MatchRule = EDIT_RULE,
        within: timedelta = timedelta(hours=168),
        disorder: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.within = within
        self.disorder = disorder
        schema = (
            "left_delivery_id BIGINT, right_delivery_id BIGINT,"
            " left_id STRING, right_id STRING, similarity DOUBLE"
        )
        key = ("left_delivery_id", "right_delivery_id")
        self.links = Table(spark, f"{folder}/links", key, schema)
        self.too_late = Table(
            spark, f"{folder}/too_late", ("delivery_id",), FEED_SCHEMA
        )
        self._index = PaperIndex(
            spark, f"{folder}/recent", rule, FEED_SCHEMA, key=("delivery_id",)
        )
        self.recent = self._index.papers

    def write(self, batch: DataFrame, label: str) -> None:
        batch, received_us = materialize(batch), unix_micros("received_at")
        index_max_us, batch_max_us = (
            lit(df.agg(F.max(received_us)).first()[0]).cast("long")
            for df in (self.recent.read(), batch)
        )

        def is_older(latest_us: Column, delay: timedelta) -> Column:
            return coalesce(
                received_us < latest_us - to_microseconds(delay), lit(False)
            )

        # Commit both outputs with the batch label before updating the index, so a retry that
        # sees an advanced high-water mark leaves them unchanged.
        self.too_late.upsert(
            batch.filter(is_older(index_max_us, self.disorder)).distinct(), label=label
        )
        # Add only the batch's left deliveries as candidates, so intra-batch pairs match once.
        candidates = self._index.to_search(batch)
        candidates = candidates.unionByName(
            batch.filter(is_left()).select(candidates.columns)
        )
        keep_cols = ["paper_id", "delivery_id", "received_at"]
        pairs = match_incoming_rows(candidates, batch, self.rule, keep_cols)
        time_diff_us = unix_micros("arrival_received_at") - unix_micros(
            "standing_received_at"
        )
        pairs_in_window = pairs.filter(
            F.abs(time_diff_us) <= to_microseconds(self.within)
        )
        links = add_side_columns(pairs_in_window, "delivery_id", "id")
        links = links.select(*self.links.key, *PAIR_KEY, "similarity").distinct()
        self.links.upsert(links, label=label)
        is_expired = is_older(
            greatest(index_max_us, batch_max_us), self.within + self.disorder
        )
        self._index.upsert(batch.filter(~is_expired).distinct())
        self.recent.upsert(
            batch.limit(0), deleted=self.recent.read().filter(is_expired)
        )

    def late_deliveries(self) -> int:
        """Count the deliveries that exceeded the allowed lateness and may be missing links."""
        return self.too_late.read().count()

    def result(self) -> DataFrame:
        return self.links.read()
