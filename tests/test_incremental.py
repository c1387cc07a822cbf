"""Tests that incremental updates match a full recompute, regardless of batching or interruption."""

import pytest

from papertwine import MatchRule
from papertwine.operators.arrivals import PaperIndex, add_side_columns
from papertwine.operators.matching import (
    max_similarity_per_pair,
    match_ids,
    with_fitted_metric,
)
from papertwine.operators.sides import union_sides
from papertwine.plans.catalog import StoredCatalog
from papertwine.plans.incremental import StoredEntities, StoredMatches
from papertwine.queries import sql_parts as sql
from papertwine.queries import upkeep_sql
from papertwine.runtime import create_local_df
from papertwine.schema import FEED_SCHEMA
from papertwine.sources import store
from papertwine.sources.datasets import read_catalogs
from tests import made_up
from tests.made_up import START_TIME, Delivery, Paper
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    papers,
    run_sql,
    stop_before_writing,
)


@pytest.fixture
def batches(spark):
    """Split the change feed into two batches, with the newer changes first."""
    changes = sorted(made_up.feed(), key=lambda change: change.changed_at, reverse=True)
    return [
        create_local_df(spark, batch, FEED_SCHEMA)
        for batch in (changes[:60], changes[60:])
    ]


def test_late_batches_and_replays_do_not_undo_changes(
    spark, data_dirs, tmp_path, batches
):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.create(*read_catalogs(spark, data_dirs["odd"]))
    for batch in batches:
        catalog.merge(batch)
    mtimes = get_file_mtimes(tmp_path)
    catalog.merge(batches[0].union(batches[1]))
    assert get_file_mtimes(tmp_path) == mtimes
    assert_same_rows(
        catalog.papers(), run_sql(upkeep_sql.UPSERTED_CATALOGS, data_dirs["odd"])[1]
    )


@pytest.mark.parametrize(
    ("view", "table", "full_run"),
    [
        (StoredMatches, "matches", sql.deduplicate_pairs(sql.levenshtein_matches())),
        (
            StoredEntities,
            "assignment",
            f"FROM ({sql.entities(sql.levenshtein_matches())})",
        ),
    ],
    ids=["matches", "entities"],
)
def test_next_update_recovers_interrupted_update(
    spark, data_dirs, tmp_path, batches, view, table, full_run
):
    stored = view(spark, str(tmp_path))
    stored.create(*read_catalogs(spark, data_dirs["odd"]))
    with stop_before_writing(stored.catalog.table):
        stored.update(batches[0])
    stored.update(batches[1])
    expected = run_sql(
        f"WITH {sql.build_side_ctes(sql.UPDATED_CATALOGS)} {full_run}", data_dirs["odd"]
    )[1]
    assert_same_rows(getattr(stored, table).read(), expected)

    mtimes = get_file_mtimes(tmp_path)
    stored.update(batches[0].union(batches[1]))
    assert get_file_mtimes(tmp_path) == mtimes


def test_updates_split_and_remerge_entity(spark, tmp_path):
    def get_entity_sizes():
        sizes = stored.assignment.read().groupBy("entity_id").count()
        return sorted(size for _, size in sizes.collect())

    left, right = made_up.make_match_chain(9)
    stored = StoredEntities(spark, str(tmp_path))
    stored.create(papers(spark, left), papers(spark, right))
    versions = [(left[2]._replace(title="?"), [1, 4, 4]), (left[2], [9])]
    for i, (paper, expected_sizes) in enumerate(versions):
        stored.update(
            create_local_df(
                spark,
                [Delivery(i, "left", *paper, START_TIME, START_TIME)],
                FEED_SCHEMA,
            )
        )
        assert get_entity_sizes() == expected_sizes


def test_index_returns_only_candidates_and_compacts_stale_texts(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    monkeypatch.setattr(store, "REWRITE_SHARE", 0)
    index = PaperIndex(spark, str(tmp_path))
    index.replace(union_sides(*read_catalogs(spark, data_dirs["small"])))
    initial_text_count = index.signatures.read().select("text_id").distinct().count()
    versions = [
        papers(spark, [Paper("new", word * 9, "")]) for word in ("one ", "two ", "six ")
    ]
    for df in versions:
        index.upsert(df.selectExpr("'left' AS side", "*"))
    hit_counts = [
        index.near(df.selectExpr("'right' AS side", "*")).count() for df in versions
    ]
    assert hit_counts == [0, 0, 1]
    assert (
        index.signatures.read().select("text_id").distinct().count()
        == initial_text_count + 2
    )


def test_index_skips_papers_sharing_only_a_prefix(spark, tmp_path):
    suffixes = [
        "on joins over streams of records",
        "without any bulky fuzzy wax mock",
        "of it all",
    ]
    existing = [
        Paper(str(n), f"A short survey {suffix}", "")
        for n, suffix in enumerate(suffixes)
    ]
    index = PaperIndex(spark, str(tmp_path))
    index.replace(union_sides(papers(spark, existing), papers(spark, [])))
    candidates = index.near(union_sides(papers(spark, []), papers(spark, existing[:1])))
    assert [row.paper_id for row in candidates.collect()] == ["0"]


@pytest.mark.parametrize(
    "rule",
    [
        ("levenshtein", 0.8),
        ("char_jaccard", 0.9),
        ("token_jaccard", 0.7),
        ("tfidf", 0.8),
    ],
    ids=str,
)
def test_index_finds_all_matches_for_each_metric(spark, tmp_path, rule):
    left, right = (papers(spark, rows) for rows in made_up.catalogs())
    rule = with_fitted_metric(MatchRule(*rule), left, right)
    index = PaperIndex(spark, str(tmp_path), rule)
    index.replace(union_sides(left, right))
    matches = add_side_columns(index.match(union_sides(left.limit(0), right)), "id")
    assert_same_rows(max_similarity_per_pair(matches), match_ids(left, right, rule))


def test_rejects_unfitted_corpus_dependent_metric(spark, tmp_path):
    with pytest.raises(ValueError, match="fixed model"):
        StoredMatches(spark, str(tmp_path), MatchRule("tfidf"))
