"""Incremental matching of small batches of papers against the other source's existing papers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from papertwine.metrics import TfidfCosine, get_metric
from papertwine.operators.matching import EDIT_RULE, MatchRule, match_rows, match_texts
from papertwine.operators.sides import is_left, other_side
from papertwine.operators.text_join import get_signature_scheme
from papertwine.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    create_local_df,
    spread,
    run_concurrently,
)
from papertwine.schema import PAPER_KEY, PAPERS_SCHEMA
from papertwine.sources.clustered import ClusteredTable, apply_bloom_filter

# A batch is a bulk load if it reaches both this row count and this fraction of the existing papers.
BULK_ARRIVALS = 10_000
BULK_LOAD_FRACTION = 1 / 16


class PaperIndex:
    """Persistent index of the papers from both sources and the signatures of their texts.

    An incoming batch reads only the signatures it probes. Each is stored with its text's sketch,
    so chance collisions are pruned before the papers are fetched. An upsert appends only its own
    signatures, without shuffling existing papers or recomputing their features or signatures.
    Stale signatures resolve to no paper and are dropped when the table is next rewritten.

    Bulk loads are matched directly against the stored papers instead. Their probes would be larger
    than the papers themselves, and chance collisions increase as the blocks grow.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: MatchRule = EDIT_RULE,
        schema: str = f"side STRING, {PAPERS_SCHEMA}",
        key: Sequence[str] = PAPER_KEY,
    ) -> None:
        self._rule = rule
        self._metric = get_metric(rule.metric)
        if rule.ngrams:
            raise ValueError("arrivals are matched within key blocks, not by n-grams")
        if isinstance(self._metric, TfidfCosine) and self._metric.model is None:
            raise ValueError(
                "stored scores need a fixed model; pass TfidfCosine(model)"
            )
        self._search = get_signature_scheme(self._metric, rule.threshold)
        text_id = xxhash64("side", *rule.keys, rule.text())
        self.papers = ClusteredTable(
            spark, f"{folder}/papers", key, schema, hashed=text_id
        )
        empty_signatures = self._signed(
            self._sketched(create_local_df(spark, [], schema)), "left"
        )
        self.signatures = ClusteredTable(
            spark,
            f"{folder}/signatures",
            schema=", ".join(
                f"{name} {dtype}" for name, dtype in empty_signatures.dtypes
            ),
            hashed="signature",
        )

    def replace(self, papers: DataFrame) -> None:
        """Overwrite the index with ``papers``."""
        self._sign_all(papers)
        self.papers.fill(
            papers.select(self.papers.read().columns).distinct(), papers.count()
        )

    def upsert(self, papers: DataFrame) -> None:
        """Upsert ``papers`` by key. This operation is idempotent."""
        if self.signatures.needs_rewrite():
            self._sign_all(self.papers.read())
        signatures = self._signed(self._sketched(papers), "left")
        run_concurrently(
            lambda: self.signatures.append(signatures),
            lambda: self.papers.upsert(papers),
        )

    def near(self, incoming: DataFrame) -> DataFrame:
        """Return the stored candidate papers for ``incoming``, a superset of its matches."""
        # Probes are many times larger than their texts, so recompute them on each use.
        texts = materialize(self._sketched(incoming.withColumn("side", other_side())))
        probes = self._signed(texts, "right").selectExpr(
            "signature AS probed", "sketch AS probe"
        )
        is_candidate = expr("signature = probed") & self._search.plausible(
            "sketch", "probe"
        )
        postings = self.signatures.fetch(probes, "probed", mostly_absent=True)
        if probes.count() <= MAX_BROADCAST_ROWS:
            probes = broadcast(probes)
        else:
            postings = materialize(postings)
            probes = apply_bloom_filter(
                probes, "probed", postings.select("signature")
            ).hint("merge")
        candidates = postings.join(probes, is_candidate, "left_semi")
        return materialize(self.papers.fetch(candidates, "text_id"))

    def to_search(self, incoming: DataFrame) -> DataFrame:
        """Return the candidates from :meth:`near`, or all stored papers for a bulk load."""
        batch_size = incoming.count()
        existing = self.papers.read()
        is_bulk = (
            batch_size >= BULK_ARRIVALS
            and batch_size >= BULK_LOAD_FRACTION * existing.count()
        )
        return existing if is_bulk else self.near(incoming)

    def match(
        self, incoming: DataFrame, keep: Sequence[str] = ("paper_id",)
    ) -> DataFrame:
        """Run :func:`match_incoming_rows` against the stored papers."""
        return match_incoming_rows(self.to_search(incoming), incoming, self._rule, keep)

    def _sign_all(self, papers: DataFrame) -> None:
        signatures = self._signed(materialize(self._sketched(papers)), "left")
        self.signatures.fill(signatures, signatures.count())

    def _sketched(self, papers: DataFrame) -> DataFrame:
        texts = self._rule.texts(papers, "side").dropna().distinct()
        texts = spread(texts, *texts.columns)
        return self._search.sketch(self._metric.with_features(texts))

    def _signed(self, texts: DataFrame, join_side: str) -> DataFrame:
        block_keys = ["side", *self._rule.keys]
        return self._search.emit(texts, join_side).select(
            xxhash64(*block_keys, "signature").alias("signature"),
            xxhash64(*block_keys, "text").alias("text_id"),
            "sketch",
        )


def link_incoming_texts(
    existing: DataFrame, incoming: DataFrame, rule: MatchRule
) -> DataFrame:
    """Like :func:`match_incoming_rows`, but return ``standing_text`` to ``arrival_text`` links."""
    flipped, side_rule = _filed(existing, rule)
    return _rename_role_columns(match_texts(flipped, incoming, side_rule))


def match_incoming_rows(
    existing: DataFrame, incoming: DataFrame, rule: MatchRule, keep: Sequence[str]
) -> DataFrame:
    """Return one row per match between an incoming row and an existing row on the other side.

    ``side`` comes from the incoming row. The ``keep`` columns are prefixed with ``standing``
    (existing) and ``arrival`` (incoming), and are null for a row that lacks them.
    """
    flipped, side_rule = _filed(existing, rule)
    flipped = flipped.unionByName(incoming.limit(0), allowMissingColumns=True)
    return _rename_role_columns(
        match_rows(flipped, incoming, side_rule, keep, repeats=False)
    )


def add_side_columns(pairs: DataFrame, *names: str) -> DataFrame:
    """Add ``left_<name>`` and ``right_<name>`` columns from the incoming and existing values."""
    columns = {}
    for name in names:
        incoming = col(f"arrival_{name}")
        existing = col(f"standing_{name}")
        columns[f"left_{name}"] = when(is_left(), incoming).otherwise(existing)
        columns[f"right_{name}"] = when(is_left(), existing).otherwise(incoming)
    return pairs.withColumns(columns)


def _filed(existing: DataFrame, rule: MatchRule) -> tuple[DataFrame, MatchRule]:
    """Flip ``side`` on the existing rows and block on it, so one join covers both directions."""
    side_rule = replace(rule, block_on=("side", *rule.block_on))
    return existing.withColumn("side", other_side()), side_rule


def _rename_role_columns(pairs: DataFrame) -> DataFrame:
    roles = {"left": "standing", "right": "arrival"}
    parts = (name.partition("_") for name in pairs.columns)
    return pairs.toDF(
        *(roles.get(prefix, prefix) + sep + suffix for prefix, sep, suffix in parts)
    )
