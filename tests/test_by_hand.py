"""Small test cases with hand-computed results for queries otherwise validated against SQL."""

from papertwine.learning.thresholds import learn_thresholds
from papertwine.operators.coverage import duplicates_within, suggest_years
from papertwine.operators.sides import union_sides
from papertwine.runtime import create_local_df
from papertwine.schema import LABELS_SCHEMA
from tests.made_up import Paper
from tests.support import assert_same_rows, papers


def make_paper_with_edits(paper_id, edits, pub_year=2000, letter="a"):
    """Build a paper whose text is at edit distance ``edits`` from ``letter * 9`` plus a space."""
    return Paper(paper_id, letter * (9 - edits) + "#" * edits, "", pub_year=pub_year)


def test_suggests_earliest_year_of_best_matches_for_undated_paper(spark):
    left = [
        make_paper_with_edits("undated", 0, None),
        make_paper_with_edits("unlike", 5, None),
    ]
    left += [
        make_paper_with_edits("half", 0, None),
        make_paper_with_edits("half", 9, 1980),
    ]
    right = [
        make_paper_with_edits("near", 1, 1990),
        make_paper_with_edits("x", 0, 2005),
        make_paper_with_edits("y", 0, 2001),
    ]
    suggestions_df = suggest_years(papers(spark, left), papers(spark, right))
    assert_same_rows(suggestions_df, [("left", "undated", 2001, 1.0)])


def test_learns_highest_threshold_with_best_f1(spark):
    # A threshold of 0.7 gives three true positives and one false positive; at 0.9, F1 is only 4 / 5.
    match_labels = [True, True, False, True, False]
    right = [make_paper_with_edits(str(edits), edits) for edits in range(5)]
    labels_df = create_local_df(
        spark,
        [(n, "a", str(n), is_match) for n, is_match in enumerate(match_labels)],
        LABELS_SCHEMA,
    )
    sides = papers(spark, [make_paper_with_edits("a", 0)]), papers(spark, right)
    thresholds_df = learn_thresholds(*sides, labels_df, ["levenshtein"])
    assert_same_rows(thresholds_df, [("levenshtein", 0.7, 3, 1, 0, 6 / 7)])


def test_duplicate_pairs_are_listed_once_within_each_source(spark):
    left = [
        make_paper_with_edits("c", 0),
        make_paper_with_edits("b", 0),
        make_paper_with_edits("a", 1),
        make_paper_with_edits("a", 2),
    ]
    duplicates_df = duplicates_within(
        union_sides(papers(spark, left), papers(spark, left[:1]))
    )
    assert_same_rows(
        duplicates_df.drop("side"), [("a", "b", 0.9), ("a", "c", 0.9), ("b", "c", 1.0)]
    )
