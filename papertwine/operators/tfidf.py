"""A TF-IDF model backed by a table, so that the vocabulary can scale with the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    log,
    octet_length,
    struct,
    xxhash64,
)

from papertwine.functions.numbers import total
from papertwine.functions.text import digest, terms
from papertwine.runtime import MAX_BROADCAST_ROWS, materialize, spread
from papertwine.sources.store import Table

# Sentinel term added to every text, so its count is the corpus size. No real term is empty.
EVERY_TEXT = ""
# Longer terms are broadcast only if the vocabulary as a whole is small enough to broadcast.
BROADCAST_TERM_BYTES = 64


def count_terms(distinct_texts: DataFrame) -> DataFrame:
    """Return document frequencies as ``term, df``. Counts are additive across disjoint corpora."""
    document_terms = array_append(array_distinct(terms("text")), EVERY_TEXT)
    return (
        spread(distinct_texts, "text")
        .select(explode(document_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"))
    )


@dataclass(frozen=True, eq=False)
class TfidfModel:
    """``vocabulary`` has ``term, df, idf``, with ``idf = ln((1 + num_texts) / (1 + df)) + 1``."""

    vocabulary: DataFrame

    @classmethod
    def fit(cls, corpus: DataFrame) -> TfidfModel:
        """Fit on the distinct values of the ``text`` column."""
        return cls.from_counts(count_terms(corpus.select("text").distinct()))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> TfidfModel:
        """Build a model from the output of :func:`count_terms`."""
        counts = materialize(counts)
        num_texts = counts.filter(col("term") == EVERY_TEXT).agg(total("df")).first()[0]
        idf = log((1.0 + num_texts) / (1.0 + col("df"))) + 1.0
        return cls(
            counts.filter(col("term") != EVERY_TEXT).select(
                "term", "df", idf.alias("idf")
            )
        )

    @classmethod
    def load(cls, table: Table) -> TfidfModel:
        """Load the model last saved to ``table``."""
        return cls(table.read())

    def save(self, table: Table) -> None:
        """Save the model to ``table``, overwriting any previous one."""
        table.replace(self.vocabulary)

    def fingerprint(self) -> int | None:
        """Return an order-independent hash of the terms and their weights."""
        return self.vocabulary.agg(bit_xor(xxhash64("term", "idf"))).first()[0]

    def with_vectors(self, texts: DataFrame, name: str) -> DataFrame:
        """Add the unit vector of ``text`` as a map from term to weight, rarest term first.

        Unknown terms are dropped before normalization. ``texts`` must not have duplicate rows.
        """
        exploded_terms = texts.select(
            struct(*texts.columns).alias("row"),
            digest(*texts.columns).alias("row_key"),
            terms("text").alias("terms"),
        ).selectExpr("*", "posexplode_outer(array_distinct(terms)) AS (place, term)")
        # Keep the original row on its first term only, to avoid shuffling a copy per term.
        term_counts = exploded_terms.selectExpr(
            "row_key",
            "if(place > 0, NULL, row) AS row",
            "term",
            "size(terms) - size(array_remove(terms, term)) AS count",
        )
        entry = "if(idf IS NULL, NULL, struct(idf, term, count * idf AS weight))"
        vectors = (
            self._with_idf(term_counts)
            .groupBy("row_key")
            .agg(
                expr("any_value(row, true) AS row"),
                expr(f"sort_array(collect_list({entry}), false) AS entries"),
                expr("sqrt(sum(pow(count * idf, 2))) AS norm"),
            )
        )
        weights = "transform(entries.weight, weight -> weight / norm)"
        return vectors.selectExpr(
            "row.*", f"map_from_arrays(entries.term, {weights}) AS {name}"
        )

    def transform(self, texts: DataFrame) -> DataFrame:
        """Return the vectors in long format, replacing ``text`` with ``term`` and ``weight``."""
        vectors = self.with_vectors(spread(texts, *texts.columns), "vector")
        return vectors.selectExpr(
            "* EXCEPT (text, vector)", "explode(vector) AS (term, weight)"
        )

    def _with_idf(self, term_counts: DataFrame) -> DataFrame:
        """Add each term's IDF. Frequent terms would be hot keys, so they are always broadcast."""
        term_bytes = octet_length("term")
        totals = self.vocabulary.agg(count("*"), total(term_bytes), total("df"))
        vocab_size, vocab_bytes, total_doc_freq = totals.first()
        if max(vocab_size, vocab_bytes / BROADCAST_TERM_BYTES) <= MAX_BROADCAST_ROWS:
            return term_counts.join(broadcast(self.vocabulary), "term", "left")
        # Fewer than MAX_BROADCAST_ROWS terms can exceed this share of the total document frequency.
        is_frequent = col("df") * float(MAX_BROADCAST_ROWS) > total_doc_freq
        frequent = self.vocabulary.filter(
            is_frequent & (term_bytes <= BROADCAST_TERM_BYTES)
        )
        rare = self.vocabulary.selectExpr("binary(term) AS sought", "idf AS rare_idf")
        weighted = (
            term_counts.join(broadcast(frequent), "term", "left")
            .selectExpr(
                "*",
                "if(idf IS NULL AND term IS NOT NULL, binary(term), row_key) sought",
            )
            .join(rare.hint("merge"), "sought", "left")
            .withColumn("idf", coalesce("idf", "rare_idf"))
        )
        # The join scatters a row's terms across partitions; partial aggregation would only add work.
        return spread(weighted, "row_key")
