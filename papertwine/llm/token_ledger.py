"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

The ledger is a journal of signed entries: inserting a document adds +1 document and its token
count, and deleting it adds the negated values. Each batch tokenizes only its own texts, looks up
retractions in the journal, and adds its deltas to the previous totals. Entries and new totals are
committed in a single write labelled with the batch id, which makes commits atomic and idempotent.
A commit periodically compacts the journal into one net entry per document and tokenizer. Data from
earlier commits can then be expired, but their ``_SUCCESS`` markers are needed to detect replays.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from papertwine.llm.tokenizer import Tokenizer
from papertwine.runtime import broadcast_if_small, materialize
from papertwine.sources.store import Table

GROUP_COLUMNS = ["source", "lang", "tokenizer"]

_ENTRY_COLUMNS = ["doc_id", "content", *GROUP_COLUMNS]
_LEDGER_SCHEMA = (
    "is_total BOOLEAN, doc_id BIGINT, content BIGINT,"
    " source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_tokens BIGINT"
)
_BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class TokenLedger:
    """A token ledger stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = Table(spark, folder, schema=_LEDGER_SCHEMA)

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens``, reading only the latest batch.

        A null source or language is a valid group key. Groups with no documents are omitted.
        """
        latest = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *self.table.folders()[-1:]
        )
        return latest.filter("is_total").select(*GROUP_COLUMNS, "n_docs", "n_tokens")

    def document_counts(self) -> DataFrame:
        """Return the same counts as :meth:`totals`, broken down by ``doc_id``."""
        return _aggregate_net_counts(self._journal(), ["doc_id", *GROUP_COLUMNS])

    def commit(
        self,
        batch_id: str,
        tokenizers: Sequence[Tokenizer],
        docs: DataFrame | None = None,
        deleted_ids: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``docs`` (``doc_id, source, lang, text``) are upserted by id. Counts for tokenizers that are
        not passed are kept as long as the document is unchanged, so a new version can be backfilled
        on its own. ``deleted_ids`` (``doc_id``) are removed for all tokenizers.

        Null text has zero tokens. Duplicate ids within a batch are deduplicated deterministically,
        and a delete takes precedence over an upsert. Deleting an unknown id is a no-op. Rows with a
        null id are all counted and cannot be updated or deleted later. Other columns are ignored.
        """
        if not _BATCH_ID_PATTERN.fullmatch(batch_id):
            raise ValueError(f"a batch id must match {_BATCH_ID_PATTERN.pattern}")
        if not tokenizers:
            raise ValueError("at least one tokenizer is needed")
        if self.table.has_label(batch_id):
            return False
        by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}
        changes = materialize(self._changes(by_version, docs, deleted_ids))
        counts = explode("counts").alias("tokenizer", "n_tokens")
        additions = changes.select("doc_id", "content", "source", "lang", counts)
        entries = additions.withColumn("n_docs", lit(1).cast("long"))
        if self.table.exists():
            entries = materialize(
                entries.unionByName(self._retractions(changes, list(by_version)))
            )
        prev_totals = self.totals()
        totals = _aggregate_net_counts(
            prev_totals.unionByName(entries.select(prev_totals.columns)), GROUP_COLUMNS
        )
        write = self.table.append
        if self.table.is_fragmented():
            all_entries = self._journal().select(entries.columns).unionByName(entries)
            entries = _aggregate_net_counts(all_entries, _ENTRY_COLUMNS)
            write = self.table.replace
        rows = entries.withColumn("is_total", lit(False)).unionByName(
            totals.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        write(rows, label=batch_id)
        return True

    def _changes(
        self,
        tokenizers: dict[str, Tokenizer],
        docs: DataFrame | None,
        deleted_ids: DataFrame | None,
    ) -> DataFrame:
        """Return one row per changed id, with ``counts`` by tokenizer version (null if deleted)."""
        empty_df = self._journal().limit(0).withColumn("text", lit(""))
        upserts = (empty_df if docs is None else docs).select(
            col("doc_id").cast("long"),
            when(isnull("doc_id"), monotonically_increasing_id()).alias("stand_in"),
            lit(False).alias("is_deleted"),
            xxhash64(to_json(struct("source", "lang")), "text").alias("content"),
            "source",
            "lang",
            array(
                *(tokenizer.count(col("text")) for tokenizer in tokenizers.values())
            ).alias("counts"),
        )
        deletes = (empty_df if deleted_ids is None else deleted_ids).select(
            col("doc_id").cast("long"), lit(True).alias("is_deleted")
        )
        change = struct("is_deleted", "content", "source", "lang", "counts")
        return (
            upserts.unionByName(deletes.dropna(), allowMissingColumns=True)
            .groupBy("doc_id", "stand_in")
            .agg(F.max(change).alias("change"))
            .select("doc_id", "change.*")
            .withColumn("counts", map_from_arrays(lit(list(tokenizers)), "counts"))
        )

    def _retractions(self, changes: DataFrame, versions: list[str]) -> DataFrame:
        """Return entries that negate the current counts replaced or invalidated by ``changes``."""
        new_hashes = changes.selectExpr("doc_id", "content AS new_content")
        is_stale = col("tokenizer").isin(versions) | ~expr("content <=> new_content")
        stale_entries = (
            self._journal()
            .join(broadcast_if_small(new_hashes), "doc_id")
            .filter(is_stale)
        )
        net_counts = _aggregate_net_counts(stale_entries, _ENTRY_COLUMNS)
        return net_counts.withColumns(
            {name: -col(name) for name in ("n_docs", "n_tokens")}
        )

    def _journal(self) -> DataFrame:
        return self.table.read().filter("NOT is_total")


def _aggregate_net_counts(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return entries.groupBy(keys).agg(*sums).filter("n_docs != 0")
