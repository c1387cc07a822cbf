"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from papertwine.llm.collocations import find_collocations, top_collocations
from papertwine.llm.corpus import held_out, read
from papertwine.llm.decontamination import find_leaks, split_items
from papertwine.llm.fingerprints import Fingerprinter
from papertwine.llm.jaccard_join import JaccardJoin
from papertwine.llm.language import fit_language_model, identify_languages
from papertwine.llm.licenses import (
    find_notices,
    fit_license_model,
    licenses_by_document,
)
from papertwine.llm.mixing import assign_cyclic_weights, mix_sources
from papertwine.llm.negatives import mine_hard_negatives
from papertwine.llm.quality import fit_quality_model, score_quality
from papertwine.llm.repeats import find_repeats
from papertwine.llm.toxicity import COMMON_INSULTS, ToxicityModel, score_toxicity
from papertwine.llm.toxicity_training import fit_toxicity_model
from papertwine.llm.warc import list_archives, resolve_revisits, write_archives
from papertwine.runtime import new_work_dir

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
ROWS_PER_ANCHOR = 100
PHRASES_PER_LANGUAGE = 2000


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    items = split_items(read(spark, data_dir, "benchmark"))
    return find_leaks(read(spark, data_dir, "documents"), items).select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using those labelled good as the trusted set."""
    docs = read(spark, data_dir, "documents")
    trusted = read(spark, data_dir, "labels").filter("quality = 1")
    return score_quality(docs, fit_quality_model(docs, trusted))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family declared in each document, or ``unknown``."""
    docs = read(spark, data_dir, "documents")
    return licenses_by_document(docs, find_notices(docs, fit_license_model(docs)))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model from ``COMMON_INSULTS`` and the labels outside the held-out set."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(
        read(spark, data_dir, "documents"), labels, known=COMMON_INSULTS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and prediction for each document."""
    scores = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _with_held_out(scores.drop("hits"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read back their metadata."""
    archive_dir = new_work_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(list_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out set."""
    docs = read(spark, data_dir, "documents")
    return _with_held_out(
        identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights cycling 5, 2, 1."""
    docs = read(spark, data_dir, "documents")
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).by_document()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 50+ byte matches with earlier ones and hash the remaining bytes."""
    return find_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at a word 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin(read(spark, data_dir, "documents")).classes().drop("copy_of")


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows, using ids divisible by 100 as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % ROWS_PER_ANCHOR == 0)


def version_similarity(versions: DataFrame) -> DataFrame:
    """Score the similarity of each ``text`` to its ``edited`` version and the ``next`` document."""
    hasher = Fingerprinter()
    text = coalesce("text", lit(""))
    signatures = versions.select(
        "doc_id",
        length(text).cast("long").alias("n_chars"),
        sha2(coalesce("edited", lit("")), 256).alias("edited_sha256"),
        *(hasher.version(col(name)).alias(name) for name in ("text", "edited", "next")),
    )
    comparisons = signatures.withColumns(
        {
            f"to_{name}": hasher.compare(col("text"), col(name))
            for name in ("edited", "next")
        }
    )
    return comparisons.select(
        *signatures.columns[:3],
        hasher.fingerprint(col("text")).alias("fingerprint"),
        hasher.fingerprint(col("edited")).alias("edited_fingerprint"),
        col("to_edited.likeness").alias("near_edited"),
        col("to_next.likeness").alias("near_next"),
        "to_edited.removed",
        "to_edited.added",
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language."""
    collocations = find_collocations(read(spark, data_dir, "documents"))
    return top_collocations(collocations, PHRASES_PER_LANGUAGE)


def _with_held_out(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", held_out().alias("held_out"), *predictions.columns[1:]
    )
