"""Tests that evaluate trained models on held-out pairs or against a reference implementation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from papertwine.learning import classifier
from papertwine.learning.blocking_rules import BlockingRule, learn_blocking_rules
from papertwine.learning.classifier import PairClassifier
from papertwine.learning.features import FEATURES
from papertwine.queries import blocking_sql, matching_sql, models
from papertwine.runtime import create_local_df
from papertwine.schema import LABELS_SCHEMA
from papertwine.sources.datasets import read_catalogs, read_table
from papertwine.sources.store import Table
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers, run_sql

VALID_LABELS_SQL = """
    FROM pair_labels WHERE is_match IS NOT NULL AND left_id IN (SELECT paper_id FROM left_papers)
        AND right_id IN (SELECT paper_id FROM right_papers)"""


def load_valid_labels(data_dir):
    """Map each valid label ID to (ID pair, is_match, baseline rule prediction)."""
    baseline = {row[:2] for row in run_sql(matching_sql.EDIT_MATCHES, data_dir)[1]}
    rows = run_sql(VALID_LABELS_SQL, data_dir)[1]
    return {
        label_id: ((a, b), is_match, (a, b) in baseline)
        for label_id, a, b, is_match in rows
    }


def f1_score(outcomes):
    n = Counter(outcomes)
    return 2 * n[True, True] / (2 * n[True, True] + n[True, False] + n[False, True])


def test_field_weights_match_reference_em_fit(spark, data_dirs):
    patterns = [
        (
            float(brute_force.edit_similarity(a.title, b.title)) >= 0.9,
            float(brute_force.edit_similarity(a.authors, b.authors)) >= 0.9,
            bool(a.venue) and a.venue == b.venue,
        )
        for a, b in brute_force.same_year_pairs(*made_up.catalogs())
        if brute_force.char_ngrams(a.authors) & brute_force.char_ngrams(b.authors)
    ]
    agreement = np.array(patterns)
    prior = 0.1
    m = np.full(3, 0.9)
    u = np.full(3, 0.1)
    for _ in range(21):
        match = prior * np.where(agreement, m, 1 - m).prod(axis=1)
        p = match / (match + (1 - prior) * np.where(agreement, u, 1 - u).prod(axis=1))
        estimates = (
            p.mean(),
            p @ agreement / p.sum(),
            (1 - p) @ agreement / (1 - p).sum(),
        )
        prior, m, u = (np.clip(value, 1e-6, 1 - 1e-6) for value in estimates)
    expected = [
        (*key, n, p[patterns.index(key)]) for key, n in Counter(patterns).items()
    ]
    assert_same_rows(models.learn_field_weights(spark, data_dirs["odd"]), expected)


def test_cross_validation_beats_baseline_and_is_deterministic(spark, data_dirs):
    labels = load_valid_labels(data_dirs["small"])
    rows = sorted(
        models.cross_validate_match_classifier(spark, data_dirs["small"]).collect()
    )
    assert [row.label_id for row in rows] == sorted(labels)
    assert all(row.predicted == (row.probability >= 0.5) for row in rows)
    baseline_f1 = f1_score(label[1:] for label in labels.values())
    assert f1_score((row.is_match, row.predicted) for row in rows) > baseline_f1 + 0.05
    rerun = models.cross_validate_match_classifier(spark, data_dirs["small"])
    assert rows == sorted(rerun.collect())


def test_cross_validation_has_no_label_leakage(spark, data_dirs):
    labels = read_table(spark, data_dirs["odd"], "pair_labels")
    examples = classifier.build_labelled_examples(
        *read_catalogs(spark, data_dirs["odd"]), labels
    )
    is_target = expr("left_id = 'copy2' AND right_id = 'copy2'")
    flipped = examples.withColumn("is_match", col("is_match") != is_target)
    before, after = (
        classifier.cross_validate(df, folds=2)
        .filter(is_target)
        .select("label_id", "probability")
        for df in (examples, flipped)
    )
    assert before.count() > 0
    assert_same_rows(before, after)


def test_classifier_predicts_every_candidate_pair(spark, data_dirs):
    labels = load_valid_labels(data_dirs["small"])
    rows = models.link_with_classifier(spark, data_dirs["small"]).collect()
    candidates = run_sql(blocking_sql.NGRAM_CANDIDATES, data_dirs["small"])[1]
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in candidates)
    predictions = {row[:2]: row for row in rows}
    labelled = [
        (predictions[pair], *rest)
        for pair, *rest in labels.values()
        if pair in predictions
    ]
    held_out = [example for example in labelled if example[0].held_out]
    assert {row for row in rows if row.held_out} == {example[0] for example in held_out}
    assert len(held_out) / len(labelled) == pytest.approx(0.3, abs=0.08)
    baseline_f1 = f1_score(example[1:] for example in held_out)
    assert (
        f1_score((is_match, row.predicted) for row, is_match, _ in held_out)
        > baseline_f1
    )


def test_examples_use_closest_rows_across_years_and_unthresholded_similarities(spark):
    left = [
        Paper("a", "Short", pub_year=1999),
        Paper("a", "A much fuller row", pub_year=1998),
    ]
    right = [Paper("b", "Short"), Paper("c", "Sharp knife")]
    labels = create_local_df(
        spark, [(1, "a", "b", True), (2, "a", "c", False)], LABELS_SCHEMA
    )
    examples = classifier.build_labelled_examples(
        papers(spark, left), papers(spark, right), labels
    )
    title_edit = col("features")[FEATURES.index("title_edit")]
    assert_same_rows(examples.select("label_id", title_edit), [(1, 1.0), (2, 3 / 11)])


def test_classifier_save_and_load_round_trip(spark, tmp_path):
    model = PairClassifier(-1.5, tuple(n / 7 for n in range(len(FEATURES))))
    model.save(Table(spark, str(tmp_path)))
    assert PairClassifier.load(Table(spark, str(tmp_path))) == model


def test_active_learning_beats_baseline_with_few_labels(spark, data_dirs):
    labels = load_valid_labels(data_dirs["small"])
    rows = models.active_learning(spark, data_dirs["small"]).collect()
    labelled_pairs = {label[0] for label in labels.values()}
    assert Counter(row.step for row in rows) == dict.fromkeys(range(1, 6), 40)
    assert len({row[1:3] for row in rows}) == len(rows)
    assert all(row.answered == (row[1:3] in labelled_pairs) for row in rows)
    f1_by_step = {row.step: row.held_out_f1 for row in rows}
    assert f1_by_step[5] > max(
        f1_by_step[1], f1_score(label[1:] for label in labels.values())
    )


def test_selects_cheapest_blocking_rules_covering_true_matches(spark):
    left = [Paper(str(n), f"Title {n}", f"Author {n}") for n in range(10)]
    right = [p._replace(title=p.title.upper() + ".", authors=None) for p in left[:7]]
    right += [p._replace(title="Lost") for p in left[7:]]
    labels = create_local_df(
        spark, [(n, str(n), str(n), True) for n in range(11)], LABELS_SCHEMA
    )
    rules = [BlockingRule((name,)) for name in ("pub_year", "title", "authors")]
    learned = learn_blocking_rules(
        papers(spark, left), papers(spark, right), labels, rules, held_out_share=0
    ).collect()
    assert {(row.rule, row.comparisons) for row in learned} == {
        ("title", 7),
        ("authors", 3),
    }
    assert (learned[-1].training_recall, learned[-1].reduction) == (1.0, 0.9)


def test_learned_blocking_rules_generalize_to_held_out_pairs(spark, data_dirs):
    last_step = models.learn_blocking_rules(spark, data_dirs["small"]).collect()[-1]
    assert last_step.held_out_recall > 0.93
    assert last_step.reduction > 0.97


@pytest.mark.parametrize(
    "query",
    [
        models.learn_field_weights,
        models.learn_blocking_rules,
        models.cross_validate_match_classifier,
        models.link_with_classifier,
        models.active_learning,
    ],
)
def test_empty_tables(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).count() == 0
