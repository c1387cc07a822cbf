"""Tests that checkpoint size is linear in the text count for jobs that count or select links."""

import random
import string
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame

from papertwine import EDIT_RULE
from papertwine.metrics.letter_counts import LetterCountSketch
from papertwine.operators import propagation, text_join
from papertwine.operators.authors import resolve_authors
from papertwine.operators.coverage import count_matches
from papertwine.operators.entities import audit_entities
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers

NUM_NEAR_DUPLICATES = 1000


def make_near_duplicates(spark, start_id=0):
    """Build near-duplicate papers whose texts differ pairwise in at most four of 64 characters."""
    titles = (
        f"A stock title of some length, in issue {start_id + n:06d}"
        for n in range(NUM_NEAR_DUPLICATES)
    )
    return papers(
        spark, [Paper(title[-6:], title, "Bartholomew Quince") for title in titles]
    )


@pytest.fixture
def stored(monkeypatch):
    """Record every DataFrame checkpointed during the test."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def test_count_matches_does_not_checkpoint_links(spark, stored):
    assert (
        count_matches(
            make_near_duplicates(spark), make_near_duplicates(spark), [EDIT_RULE]
        )
        .first()
        .matches
        == NUM_NEAR_DUPLICATES**2
    )
    assert max(df.count() for df in stored) < 50 * NUM_NEAR_DUPLICATES


def test_entity_audit_does_not_checkpoint_links(spark, stored):
    audit_df = audit_entities(make_near_duplicates(spark), make_near_duplicates(spark))
    assert_same_rows(
        audit_df,
        [
            (
                "left:000000",
                NUM_NEAR_DUPLICATES,
                NUM_NEAR_DUPLICATES,
                NUM_NEAR_DUPLICATES**2,
                1.0,
                1 - 3 / 64,
            )
        ],
    )
    assert max(df.count() for df in stored) < 50 * NUM_NEAR_DUPLICATES


def make_typo_variants(seed):
    rng = random.Random(seed)
    titles = [
        "The quick brown fox jumps over the lazy dog",
        "The quick brown fox: GOT VERY FAR",
    ]
    variants = (
        made_up.add_typos(rng, title, rng.randint(1, 7)) for title in titles * 60
    )
    return [Paper(f"v{n % 100}", title) for n, title in enumerate(variants)]


def test_author_resolution_does_not_checkpoint_near_duplicate_links(spark, stored):
    persons_df = (
        resolve_authors(make_near_duplicates(spark), make_near_duplicates(spark))
        .groupBy("person_id", "mentions")
        .count()
    )
    assert_same_rows(
        persons_df,
        [
            (
                "left:000000:Bartholomew Quince",
                2 * NUM_NEAR_DUPLICATES,
                2 * NUM_NEAR_DUPLICATES,
            )
        ],
    )
    assert max(df.count() for df in stored) < 50 * NUM_NEAR_DUPLICATES


def test_propagation_with_prolific_authors_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(propagation, "PROLIFIC_TEXTS", 3)
    monkeypatch.setattr(
        propagation, "find_candidates", Mock(wraps=text_join.find_candidates)
    )
    left, right = made_up.catalogs()
    links_df = propagation.propagate_by_authors(
        papers(spark, left), papers(spark, right)
    )
    assert_same_rows(links_df, brute_force.propagated_links(left, right))
    assert propagation.find_candidates.call_count == 2


def test_dissimilar_papers_by_prolific_author_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(LetterCountSketch, "may_reach", lambda *_: lit(True))
    monkeypatch.setattr(propagation, "verify", Mock(wraps=text_join.verify))
    rng = random.Random(0)
    count = propagation.PROLIFIC_TEXTS
    titles = ("".join(rng.choices(string.ascii_letters, k=70)) for _ in range(count))
    papers_df = papers(
        spark, [Paper(str(n), title, "Li") for n, title in enumerate(titles)]
    )
    assert propagation.propagate_by_authors(papers_df, papers_df).count() == count
    assert propagation.verify.call_args.args[0].count() < 2 * count
