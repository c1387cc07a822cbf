"""Tests that the similarity join returns exactly the same pairs as a brute-force comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, sha2, substring

from papertwine import (
    EDIT_RULE,
    MatchRule,
    NgramBlocking,
    match_ids,
    match_rows,
    register_metric,
    runtime,
)
from papertwine.metrics import TfidfCosine, edit, get_metric
from papertwine.metrics.base import FunctionMetric, SignatureScheme
from papertwine.metrics.sets import covering_masks
from papertwine.operators import skew, text_join, tfidf
from papertwine.operators.tfidf import TfidfModel
from papertwine.queries.matching import TrigramDice
from papertwine.runtime import create_local_df
from papertwine.sources.datasets import read_catalogs
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers


def make_edited_texts(rng, threshold):
    """Yield texts of varying length with variants at and just beyond the maximum edit distance."""
    for length in [*range(1, 46), 71, 72, 90, 161, 330]:
        text = "".join(rng.choices("abcdefghijklmnop é𠮷", k=length))
        max_edits, max_inserts = (
            int(length * (1 - threshold) + 1e-9),
            int(length / threshold + 1e-9) - length,
        )
        edit_positions = {round(i * length / max_edits) for i in range(max_edits)}
        substituted = "".join(
            "#" if i in edit_positions else char for i, char in enumerate(text)
        )
        variants = [
            text,
            substituted,
            text[max_edits:],
            text[: length - max_edits],
            "#" * max_inserts + text,
        ]
        middle = length // 2
        variants += [
            text[:middle] + "#" * max_inserts + text[middle:],
            text + "#" * (max_inserts + 1),
        ]
        variants += ["#" * (max_edits // 2) + text[: length - max_edits // 2]]
        yield [text], variants + [
            made_up.add_typos(rng, text, max_edits + extra) for extra in range(3)
        ]


def make_overlapping_sets(rng, threshold):
    """Yield texts of distinct tokens (one character, doubled) with variants near the threshold."""
    for size in [*range(1, 30), 54, 55, 130, 400]:
        tokens = [chr(0x4E00 + n) * 2 for n in rng.sample(range(5000), 3 * size + 3)]
        max_removed = int(size * (1 - threshold) + 1e-9)
        offsets = [
            (0, 0),
            (max_removed, 0),
            (max_removed + 1, 0),
            (max_removed // 2, max_removed // 2 + 1),
        ]
        max_added = min(2 * size, int(size / threshold + 1e-9) - size)
        offsets += [(0, max_added), (0, max_added + 1)]
        yield [" ".join(tokens[:size])], [
            " ".join(tokens[a : size + b]) for a, b in offsets
        ]


def assert_join_is_exact(spark, metric, threshold, blocks):
    # Also test each block with its left and right sides swapped.
    blocks = [*blocks, *((right, left) for left, right in blocks)]
    left, right = (
        [
            (block_id, text)
            for block_id, block in enumerate(blocks)
            for text in block[side]
        ]
        for side in range(2)
    )
    score_fn = {
        "levenshtein": brute_force.edit_similarity,
        "char_jaccard": brute_force.jaccard,
        "token_jaccard": brute_force.token_jaccard,
        "tfidf": brute_force.tfidf_cosine(text for _, text in left + right),
    }[metric]
    expected = [
        (block_id, a, b, float(score_fn(a, b)))
        for block_id, (left_texts, right_texts) in enumerate(blocks)
        for a in left_texts
        for b in right_texts
        if score_fn(a, b) >= Fraction(str(threshold)) - Fraction(1, 10**12)
    ]
    rule = MatchRule(
        metric, threshold, ("title",), block_on=("block",), require_equal=()
    )
    input_dfs = (
        create_local_df(spark, rows, "block INT, title STRING")
        for rows in (left, right)
    )
    matches_df = match_rows(*input_dfs, rule, keep=["title"])
    assert expected
    assert_same_rows(
        matches_df.select("block", "left_title", "right_title", "similarity"), expected
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 0.8, 0.85, 0.9, 0.93, 1.0])
def test_edit_join_is_exact(spark, threshold):
    blocks = list(make_edited_texts(random.Random(1), threshold))
    assert_join_is_exact(
        spark, "levenshtein", threshold, blocks[: None if threshold > 0.5 else 40]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8])
@pytest.mark.parametrize(
    ("bands", "paired"), [(0, False), (4, False), (0, True), (4, True)]
)
def test_edit_join_is_exact_without_directory(
    spark, monkeypatch, threshold, bands, paired
):
    monkeypatch.setattr(
        edit.LongerSegmentSignatures, "emit_against", SignatureScheme.emit_against
    )
    scheme = edit.LongerSegmentSignatures(threshold, bands, paired)
    monkeypatch.setattr(edit.LongerSegmentSignatures, "for_texts", lambda *_: scheme)
    test_edit_join_is_exact(spark, threshold)


@pytest.mark.parametrize("threshold", [0.2, 0.7])
def test_edit_join_is_exact_with_shuffled_directory(spark, monkeypatch, threshold):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(text_join, "MAX_BROADCAST_ROWS", 0)
    test_edit_join_is_exact(spark, threshold)


@pytest.mark.parametrize(
    ("name", "threshold", "rows_per_pair"),
    [
        ("levenshtein", 0.7, 1.0),
        ("levenshtein", 0.8, 0.2),
        ("char_jaccard", 0.75, 1 / 3),
    ],
)
def test_low_threshold_signature_join_is_smaller_than_cross_join(
    spark, data_dirs, name, threshold, rows_per_pair
):
    metric = get_metric(name)
    signatures = metric.signatures(threshold)
    catalogs = (
        df.filter("pub_year = 2003") for df in read_catalogs(spark, data_dirs["medium"])
    )
    left, right = text_join.profile_texts(
        *map(EDIT_RULE.texts, catalogs), [], signatures, metric
    )
    left_counts_df = signatures.emit(left.texts, "left").groupBy("signature").count()
    join_size_df = (
        signatures.emit(right.texts, "right")
        .join(left_counts_df, "signature")
        .agg(F.sum("count"))
    )
    assert join_size_df.first()[0] < rows_per_pair * left.count * right.count


@pytest.mark.parametrize("threshold", [0.4, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("metric", ["char_jaccard", "token_jaccard", "tfidf"])
def test_set_and_cosine_joins_are_exact(spark, metric, threshold):
    blocks = list(make_overlapping_sets(random.Random(2), threshold))
    assert_join_is_exact(spark, metric, threshold, blocks)


@pytest.mark.parametrize("tile_rows", [1, 10**6], ids=["tiled", "shuffled"])
def test_large_input_plans_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(text_join, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(text_join, "MAX_BROADCAST_LETTERS", 0)
    monkeypatch.setattr(text_join, "MAX_UNTILED_PAIRS", 0)
    monkeypatch.setattr(text_join, "LOAD_SAMPLING", 2)
    monkeypatch.setattr(text_join, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(skew, "TILE_ROWS", tile_rows)
    left, right = made_up.catalogs()
    matches_df = match_rows(papers(spark, left), papers(spark, right))
    assert_same_rows(
        matches_df.select("left_id", "right_id", "similarity"),
        [
            (a.paper_id, b.paper_id, s)
            for a, b, s in brute_force.scored_pairs(left, right, 0.9)
        ],
    )


def test_tfidf_join_is_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_ROWS", 0)
    assert_join_is_exact(
        spark, "tfidf", 0.8, list(make_overlapping_sets(random.Random(3), 0.8))
    )


@pytest.mark.parametrize("few_on_the", ["left", "right"])
def test_join_with_one_small_side_matches_brute_force(spark, monkeypatch, few_on_the):
    monkeypatch.setattr(text_join, "MAX_BROADCAST_ROWS", 400)
    monkeypatch.setattr(text_join, "MAX_BROADCAST_LETTERS", 100)
    small = [Paper("new", "Editorial.", made_up.AUTHOR_NAMES[1])]
    large = made_up.catalogs()[0]
    left, right = (small, large) if few_on_the == "left" else (large, small)
    assert_same_rows(
        match_rows(papers(spark, left), papers(spark, right)).select(
            "left_id", "right_id"
        ),
        [
            (a.paper_id, b.paper_id)
            for a, b, _ in brute_force.scored_pairs(left, right, 0.9)
        ],
    )


@pytest.mark.parametrize("threshold", [0.85, 0.9, 0.99])
def test_signature_count_stays_within_broadcast_size_estimate(spark, threshold):
    signatures = get_metric("levenshtein").signatures(threshold)
    texts_df = signatures.sketch(
        spark.range(1, 700).selectExpr("repeat('a', int(id)) AS text")
    )
    for side in ("left", "right"):
        for length, count in (
            signatures.emit(texts_df, side).groupBy("sketch.size").count().collect()
        ):
            assert count <= signatures.most_signatures(side, 1, length) + 1e-9


def test_unrelated_texts_rarely_share_signatures(spark):
    def make_sketched_texts(salt):
        text = substring(sha2(format_string(f"{salt}%d", "id"), 512), 1, 90)
        return signatures.sketch(spark.range(2000).select(text.alias("text")))

    signatures = get_metric("levenshtein").signatures(0.9)
    left, right = (
        signatures.emit(make_sketched_texts(side), side) for side in ("left", "right")
    )
    assert left.join(right, "signature").count() < 100


@pytest.mark.parametrize("radius", range(6))
def test_masks_cover_bit_differences_within_hamming_radius(radius):
    rng = random.Random(radius)
    masks = covering_masks()[: 2 ** (radius + 1) - 1]
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_year_equality_is_enforced_with_custom_blocking_key(spark):
    undated = Paper("n", "Undated", pub_year=None)
    left = papers(spark, [Paper("a", "Same title", pub_year=1999), undated])
    right = papers(spark, [Paper("b", "Same title", pub_year=2000), undated])
    assert match_ids(left, right, MatchRule(block_on=("venue",))).count() == 0
    assert (
        match_ids(left, right, MatchRule(block_on=("venue",), require_equal=())).count()
        == 2
    )


def test_function_can_be_registered_as_metric(spark):
    register_metric("same_length", lambda a, b: F.length(a) == F.length(b))
    left, right = made_up.catalogs()
    input_dfs = papers(spark, left), papers(spark, right)
    matches_df = match_rows(
        *input_dfs, MatchRule("same_length", ngrams=NgramBlocking("title", 6))
    )
    expected = [
        (a.paper_id, b.paper_id, 1.0)
        for a, b in brute_force.same_year_pairs(left, right)
        if brute_force.char_ngrams(a.title, 6) & brute_force.char_ngrams(b.title, 6)
        and len(brute_force.text_of(a)) == len(brute_force.text_of(b))
    ]
    assert_same_rows(matches_df.select("left_id", "right_id", "similarity"), expected)
    assert_same_rows(
        match_rows(*input_dfs, MatchRule("same_length")).select("left_id", "right_id"),
        [
            (a.paper_id, b.paper_id)
            for a, b in brute_force.same_year_pairs(left, right)
            if len(brute_force.text_of(a)) == len(brute_force.text_of(b))
        ],
    )


def test_fingerprint_depends_on_content_not_object_identity(spark):
    def fit_and_fingerprint(*texts):
        model = TfidfModel.fit(create_local_df(spark, zip(texts), "text STRING"))
        return MatchRule(TfidfCosine(model)).fingerprint()

    assert (
        fit_and_fingerprint("one two", "two")
        == fit_and_fingerprint("two", "one two")
        != fit_and_fingerprint("one two", "one")
    )
    assert (
        MatchRule(TrigramDice()).fingerprint() == MatchRule(TrigramDice()).fingerprint()
    )
    functions = [lambda a, b: a == b, lambda a, b: a == b, lambda a, b: a != b]
    baseline, equivalent, different = (
        FunctionMetric(function).fingerprint() for function in functions
    )
    assert baseline == equivalent != different


def test_builtin_metric_aliases_resolve_and_cannot_be_overridden():
    assert get_metric("Jaccard") is get_metric("char_jaccard")
    with pytest.raises(ValueError, match="built-in"):
        register_metric("Levenshtein", lambda a, b: a == b)


@pytest.mark.parametrize(
    "settings",
    [
        {"metric": "nobody_added_this"},
        {"threshold": 0},
        {"threshold": 1.5},
        {"threshold": float("nan")},
        {"columns": ()},
        {"columns": ("abstract",)},
        {"block_on": ("publisher",)},
        {"ngrams": NgramBlocking("editors")},
    ],
    ids=str,
)
def test_invalid_rules_are_rejected(spark, settings):
    with pytest.raises(ValueError):
        match_rows(papers(spark, []), papers(spark, []), MatchRule(**settings))
