"""Tests for column expressions against hand-computed values."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from papertwine.functions import text
from papertwine.functions.edit_distance import edit_distances
from papertwine.functions.similarity import (
    bounded_edit_similarity,
    edit_similarity,
    jaccard,
)
from papertwine.functions.times import utc_date
from tests import brute_force


@pytest.fixture
def apply(spark):
    def evaluate(function, *values):
        columns = (lit(value).cast("string") for value in values)
        return spark.range(1).select(function(*columns)).first()[0]

    return evaluate


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("kitten", "sitting", 1 - 3 / 7),
        ("é", "e", 0),
        ("a𠮷", "a𝒩", 0.5),
        (" ", " ", 1),
        ("", "", 0),
    ],
)
def test_edit_similarity_counts_code_points(apply, left, right, expected):
    assert apply(edit_similarity, left, right) == expected


@pytest.mark.parametrize(
    ("edits", "threshold"), [(10, 0.9), (7, 0.93), (30, 0.7), (0, 1.0)]
)
def test_bounded_edit_similarity_threshold_is_inclusive(apply, edits, threshold):
    def score(num_edits):
        edited = "b" * num_edits + "a" * (100 - num_edits)
        return apply(
            lambda a, b: bounded_edit_similarity(a, b, threshold), "a" * 100, edited
        )

    assert score(edits) == pytest.approx(threshold)
    assert score(edits + 1) is None


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(*[st.text() | st.text("ab", min_size=60, max_size=140)] * 2),
        max_size=6,
    )
)
def test_bit_parallel_distance_matches_brute_force(pairs):
    distances = edit_distances([a for a, _ in pairs], [b for _, b in pairs])
    assert list(distances) == [brute_force.edit_distance(*pair) for pair in pairs]


def test_bit_parallel_distance_with_a_large_alphabet():
    alphabet = "".join(map(chr, range(0x4E00, 0x5000)))
    assert list(edit_distances([alphabet, alphabet], [alphabet[3:] + "xy", "a"])) == [
        5,
        512,
    ]


@pytest.mark.parametrize(
    ("elements", "left", "right", "expected"),
    [
        (text.character_set, "abc", "abd", 0.5),
        (text.character_set, "a𠮷a", "𠮷a", 1),
        (text.token_set, "a b", "b a c", 2 / 3),
        (text.token_set, " a\xa0b\u2003", "a b", 1),
        (text.token_set, " ", " ", 0),
    ],
)
def test_jaccard(apply, elements, left, right, expected):
    assert (
        apply(lambda a, b: jaccard(elements(a), elements(b)), left, right) == expected
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [("aaaa𠮷\n", ["aaa", "aaa", "aa𠮷", "a𠮷\n"]), ("𠮷𠮷", []), (None, [])],
)
def test_char_ngrams(apply, value, expected):
    assert apply(lambda column: text.char_ngrams(column, 3), value) == expected


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("02001", 2001),
        ("+2001", None),
        ("2001.0", None),
        ("２００１", None),
        ("2147483648", None),
    ],
)
def test_parse_year(apply, value, expected):
    assert apply(text.parse_year, value) == expected


def test_terms_split_on_combining_marks(apply):
    assert apply(text.terms, "A Cafe\u0301s log_2 ΟΔΟΣ a-b") == [
        "cafe",
        "log_2",
        "οδος",
    ]


def test_normalize_lowercases_and_strips_accents_and_punctuation(apply):
    assert apply(text.normalize, " CAFÉ, cafe\u0301\xa0– Łódź! ") == "cafe cafe łodz"


def test_digest_distinguishes_null_from_empty_and_column_positions(apply):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    assert len({bytes(apply(text.digest, *row)) for row in rows}) == len(rows)


def test_utc_date_ignores_the_session_time_zone(apply, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    instant = "1969-12-31T23:59:59.999999Z"
    assert apply(lambda value: utc_date(value.cast("timestamp")), instant) == date(
        1969, 12, 31
    )
