"""Tests that approximate and sampled results stay within their stated error bounds."""

import math
import random

import pytest

from papertwine.operators import estimates
from papertwine.queries import (
    matching,
    matching_sql,
)
from papertwine.schema import SIDES
from papertwine.sources.datasets import read_catalogs
from tests.made_up import Paper, write_tables
from tests.support import run_sql

parametrize_datasets = pytest.mark.parametrize("data", ["small", "odd", "empty"])


def scores_by_pair(statement, data_dir):
    return {
        (left, right): score for left, right, score in run_sql(statement, data_dir)[1]
    }


@parametrize_datasets
def test_approx_levenshtein_finds_all_matches(spark, data_dirs, data):
    data_dir = data_dirs[data]
    exact_scores = scores_by_pair(matching_sql.LOOSE_EDIT_MATCHES, data_dir)
    matches = matching.approx_levenshtein_match(spark, data_dir).collect()
    missed = dict(exact_scores)
    for left, right, similarity in matches:
        assert missed.pop((left, right)) == pytest.approx(similarity)
    assert not missed


def test_approx_levenshtein_handles_edits_at_random_positions(
    spark, data_dirs, tmp_path
):
    rng = random.Random(0)

    def corrupt(text):
        """Replace a random 28% of the characters with '#'."""
        positions = set(rng.sample(range(len(text)), int(0.28 * len(text))))
        return "".join("#" if i in positions else char for i, char in enumerate(text))

    catalog = read_catalogs(spark, data_dirs["small"])[0].dropna().collect()[:300]
    left = [Paper(str(n), *row[1:]) for n, row in enumerate(catalog)]
    right = [
        row._replace(title=corrupt(row.title), authors=corrupt(row.authors))
        for row in left
    ]
    data_dir = write_tables(tmp_path, {"left_papers": left, "right_papers": right})
    matches = matching.approx_levenshtein_match(spark, data_dir)
    assert matches.filter("left_id = right_id").count() == len(left)


def test_approx_tfidf_handles_non_adjacent_shared_terms(spark, tmp_path):
    def make_rows(n, side):
        # Terms of equal frequency sort by name, so five unshared terms separate the shared ones.
        shared = [f"p{n}x{k}" for k in range(4)] * 3
        unshared = [f"p{n}x{k}{side}{m}" for k in range(3) for m in range(5)]
        distractors = [
            Paper(f"decoy{n}{term}", f"{term} {term}only " * 3, "") for term in unshared
        ]
        return [Paper(str(n), " ".join(shared + unshared), ""), *distractors]

    tables = {
        f"{side}_papers": sum((make_rows(n, side) for n in range(20)), [])
        for side in SIDES
    }
    matches = matching.approx_tfidf_nearest(spark, write_tables(tmp_path, tables))
    assert {row[:2] for row in matches.collect()} == {
        (str(n), str(n)) for n in range(20)
    }


@parametrize_datasets
def test_approx_tfidf_finds_all_nearest_neighbors(spark, data_dirs, data):
    data_dir = data_dirs[data]
    exact = scores_by_pair(matching_sql.LOOSE_TFIDF_MATCHES, data_dir)
    best_scores = {
        left: exact[left, right] for left, right in sorted(exact, key=exact.get)
    }
    matches = matching.approx_tfidf_nearest(spark, data_dir).collect()
    assert len(matches) == len({row.left_id for row in matches})
    assert all(exact[row[:2]] == pytest.approx(row.similarity) for row in matches)
    nearest_count = sum(
        row.similarity > best_scores[row.left_id] - 1e-9 for row in matches
    )
    assert nearest_count == len(best_scores)


def test_find_hot_ngrams_returns_only_frequent_ngrams(spark):
    # One name is on exactly 0.2% of the rows, another on 0.09%; all other rows are unique.
    authors = (
        "CASE WHEN id % 500 = 0 THEN 'Ann Lee Jr' WHEN id < 90 THEN 'Bob Ray Sr' ELSE"
    )
    df = spark.range(100_000).selectExpr(
        f"{authors} format_string('%010d', id) END AS authors"
    )
    assert dict(estimates.find_hot_ngrams(df, df).collect()) == {"Ann Lee Jr": 400}


def test_sampled_match_counts_are_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(estimates, "ENOUGH_PAIRS", 200_000)
    # Texts offset by k share 40 - k of 40 + k characters, so they score at least 0.9 for k <= 2.
    alphabet = "".join(map(chr, range(0x4E00, 0x4E40)))
    df = spark.range(4000).selectExpr(
        f"substr('{alphabet}', int(id % 10) + 1, 39) AS title",
        "'' AS authors",
        "2000 AS pub_year",
    )
    counts = estimates.estimate_match_counts(df, df, [0.9, 1.0]).collect()
    expected = [400**2 * (10 + 2 * 9 + 2 * 8), 400**2 * 10]
    assert [row.estimated_matches for row in counts] == pytest.approx(
        expected, rel=0.05
    )
