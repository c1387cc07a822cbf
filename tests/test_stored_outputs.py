"""Tests that jobs write their tables to the given output path and return summary metrics."""

from unittest.mock import Mock

import pytest

from papertwine import NgramBlocking, TfidfModel
from papertwine.learning.classifier import PairClassifier
from papertwine.plans import entities, gram_index, models
from papertwine.runtime import create_local_df
from papertwine.schema import FEED_SCHEMA, LABELS_SCHEMA
from papertwine.sources.datasets import read_catalogs, read_table
from papertwine.sources.store import Table
from tests import brute_force, made_up
from tests.made_up import START_TIME, Delivery, Paper
from tests.support import assert_same_rows, papers


def read_stored_table(spark, base_dir, name=""):
    return Table(spark, str(base_dir / name)).read()


def test_tfidf_model_and_field_weights_are_saved(spark, data_dirs, tmp_path):
    catalogs = read_catalogs(spark, data_dirs["odd"])
    fit_result = models.store_tfidf_model(*catalogs, f"{tmp_path}/model")
    model = TfidfModel.load(Table(spark, f"{tmp_path}/model"))
    assert model.vocabulary.count() == fit_result.figures["terms"] > 0
    metrics = models.store_field_weights(*catalogs, f"{tmp_path}/weights").figures
    assert_same_rows(
        read_stored_table(spark, tmp_path, "weights").select(
            "in_match", "in_non_match"
        ),
        zip(metrics["in_match"], metrics["in_non_match"], strict=True),
    )


def test_classifier_jobs_save_model_and_links_and_report_metrics(
    spark, data_dirs, tmp_path
):
    labels_df = read_table(spark, data_dirs["odd"], "pair_labels")
    inputs = *read_catalogs(spark, data_dirs["odd"]), labels_df
    predictions_df, metrics = models.link_with_classifier(*inputs, str(tmp_path))
    links = (
        predictions_df.filter("predicted")
        .select("left_id", "right_id", "probability")
        .collect()
    )
    assert_same_rows(read_stored_table(spark, tmp_path, "links"), links)
    assert metrics["candidates"] >= metrics["links"] == len(links) > 0
    assert any(PairClassifier.load(Table(spark, f"{tmp_path}/model")).weights)
    cv_metrics = models.cross_validate_classifier(*inputs).figures
    assert all(
        0 < cv_metrics[predictor]["f1"] <= 1 for predictor in ("model", "plain_rule")
    )


def test_papers_can_be_looked_up_by_ngram(spark, data_dirs, tmp_path):
    gram_index.store_grams(*read_catalogs(spark, data_dirs["odd"]), str(tmp_path))
    lookup_keys_df = create_local_df(
        spark, [("Bartholome",), ("in nothing",)], "gram STRING"
    )
    fetched_df = (
        gram_index.gram_table(spark, str(tmp_path))
        .fetch(lookup_keys_df)
        .filter("side = 'left'")
    )
    left = made_up.catalogs()[0]
    expected_ids = {
        (row.paper_id,)
        for row in left
        if "Bartholome" in brute_force.char_ngrams(row.authors)
    }
    assert expected_ids
    assert_same_rows(fetched_df.select("paper_id"), expected_ids)


def test_scoring_requires_complete_index_with_matching_ngram_length(
    spark, tmp_path, monkeypatch
):
    paper = Paper("a", "Linking records", made_up.AUTHOR_NAMES[1])
    catalog_df = papers(
        spark, [paper, paper._replace(paper_id="b", title="Something else entirely")]
    )
    feed_df = create_local_df(
        spark,
        [Delivery(1, "left", "new", *paper[1:], START_TIME, START_TIME)] * 2,
        FEED_SCHEMA,
    )
    index_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        gram_index.score_deliveries(feed_df, index_dir)
    assert (
        gram_index.build_index(catalog_df.limit(0), catalog_df, index_dir).figures[
            "blocks"
        ]
        == 9
    )
    assert gram_index.score_deliveries(feed_df, index_dir).figures == {
        "blocks": 9,
        "candidates": 2,
        "links": 1,
    }
    with pytest.raises(ValueError, match="length 10"):
        gram_index.score_deliveries(feed_df, index_dir, NgramBlocking(length=8))
    monkeypatch.setattr(TfidfModel, "fit", Mock(side_effect=RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        gram_index.build_index(catalog_df, catalog_df, index_dir)
    with pytest.raises(ValueError, match="half-written"):
        gram_index.score_deliveries(feed_df, index_dir)


def test_verdicts_add_and_remove_links(spark, tmp_path):
    titles = {"a": "Alone together", "b": "Copied twice over", "c": "Copied twice over"}
    left = [
        *(Paper(*entry) for entry in titles.items()),
        Paper("d", "One name", pub_year=None),
    ]
    right = [*(Paper(*entry) for entry in titles.items()), Paper("d", "Another")]
    verdicts = [
        ("a", "a", False),
        ("b", "b", False),
        ("b", "c", True),
        ("d", "d", True),
    ]
    verdicts += [
        ("c", "c", True),
        ("c", "c", False),
        ("a", "d", None),
        ("a", "gone", True),
    ]
    labels_df = create_local_df(
        spark, [(n, *verdict) for n, verdict in enumerate(verdicts)], LABELS_SCHEMA
    )
    input_dfs = papers(spark, left), papers(spark, right)
    result = entities.apply_verdicts(*input_dfs, labels_df, str(tmp_path))
    assert (result.figures["links_added"], result.figures["links_removed"]) == (1, 2)
    assert_same_rows(
        read_stored_table(spark, tmp_path, "assignment")
        .drop("side", "paper_id")
        .distinct(),
        [
            ("left:a", 1, False),
            ("right:a", 1, False),
            ("left:b", 4, True),
            ("left:d", 2, False),
        ],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine").select("label_id", "reason"),
        [(4, "tied"), (5, "tied"), (7, "unknown_paper")],
    )


def test_citations_are_deduplicated_across_sources(spark, tmp_path):
    def format_dump(*records):
        lines = (
            [f"#index{i}", f"#*{title}", "#t2000", *citations]
            for i, title, *citations in records
        )
        return "\n\n".join(map("\n".join, lines))

    cited_title = "The cited paper"
    citing_title = "A later work"
    (tmp_path / "left").write_text(
        format_dump((1, cited_title, "#%1"), (2, citing_title, "#%1", " #%1 ", "#%9"))
    )
    (tmp_path / "right").write_text(
        format_dump((7, cited_title), (8, citing_title, "#%7"), (9, "Third", "#%7"))
    )
    paths = (str(tmp_path / name) for name in ("left", "right", "out"))
    counts_df, metrics = entities.merge_citation_graphs(spark, *paths)
    assert_same_rows(
        counts_df, [("left:1", 2, 1, 2), ("left:2", 0, 0, 0), ("right:9", 0, 0, 0)]
    )
    assert (metrics["citations"], metrics["quarantined_citations"]) == (2, 1)
    assert read_stored_table(spark, tmp_path, "out/mapping").count() == 5
    assert_same_rows(
        read_stored_table(spark, tmp_path, "out/graph"),
        [("left:2", "left:1", True, True), ("right:9", "left:1", False, True)],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "out/quarantine"), [("left", "2", "9")]
    )
