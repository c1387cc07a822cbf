"""Queries that fit models on the catalogs and pair labels.

Queries that write data take an ``output`` directory, which defaults to a new one under the shared
directory. The underlying jobs in :mod:`papertwine.plans.models` also return their metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertwine.learning import blocking_rules, thresholds
from papertwine.learning.active import run_active_learning
from papertwine.metrics import STRING_METRICS
from papertwine.operators.matching import EDIT_RULE
from papertwine.operators.tfidf import TfidfModel
from papertwine.plans import gram_index
from papertwine.plans import models as jobs
from papertwine.runtime import new_work_dir
from papertwine.sources.datasets import read_catalogs, read_table


def _read_catalogs_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return (*read_catalogs(spark, data_dir), read_table(spark, data_dir, "pair_labels"))


def tfidf_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a TF-IDF model on the distinct texts of both catalogs and save it."""
    output = output or new_work_dir(spark, "tfidf-model")
    return jobs.store_tfidf_model(*read_catalogs(spark, data_dir), output).rows


def tfidf_transform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's L2-normalized TF-IDF vector, using the saved catalog model."""
    feed = read_table(spark, data_dir, "paper_feed")
    texts = feed.select("delivery_id", EDIT_RULE.text()).distinct()
    return TfidfModel(tfidf_fit(spark, data_dir)).transform(texts)


def link_feed_with_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the catalog n-gram index and TF-IDF model, then score each feed record's candidates."""
    output = output or new_work_dir(spark, "linking-index")
    gram_index.build_index(*read_catalogs(spark, data_dir), output)
    return gram_index.score_deliveries(
        read_table(spark, data_dir, "paper_feed"), output
    ).rows


def learn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 on the labeled pairs for each string metric."""
    return thresholds.learn_thresholds(
        *_read_catalogs_and_labels(spark, data_dir), STRING_METRICS
    )


def learn_field_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the field weights, and return each agreement pattern's match probability."""
    output = output or new_work_dir(spark, "field-weights")
    return jobs.store_field_weights(*read_catalogs(spark, data_dir), output).rows


def learn_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a low-cost set of key and n-gram blocking rules covering nearly all true matches."""
    return blocking_rules.learn_blocking_rules(
        *_read_catalogs_and_labels(spark, data_dir)
    )


def cross_validate_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each label, with folds grouped by pair."""
    return jobs.cross_validate_classifier(
        *_read_catalogs_and_labels(spark, data_dir)
    ).rows


def link_with_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on 70% of the labeled pairs, save the model, and classify every n-gram candidate."""
    output = output or new_work_dir(spark, "classifier")
    return jobs.link_with_classifier(
        *_read_catalogs_and_labels(spark, data_dir), output
    ).rows


def active_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs queried at each active learning step and the resulting model quality."""
    return run_active_learning(*_read_catalogs_and_labels(spark, data_dir))
