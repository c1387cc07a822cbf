"""Tests that phrase counts rolled up from word windows match brute-force n-gram counts."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from papertwine.llm import queries
from papertwine.llm.collocations import (
    CollocationConfig,
    count_phrases,
    find_collocations,
    score_phrases,
    top_collocations,
)
from papertwine.llm.queries_sql import TOP_PHRASES_SQL
from papertwine.llm.word_windows import count_windows
from papertwine.runtime import create_local_df
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)


def phrase_counts(rows, max_length):
    counts = Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_length + 1):
                starts = range(len(words) - size + 1)
                counts.update(
                    (lang, tuple(words[start : start + size])) for start in starts
                )
    return counts


def brute_force_collocations(rows, config):
    counts = phrase_counts(rows, config.longest)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= config.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), freq in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * freq >= config.absorbing_percent * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - subsumed:
        freq = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        split = min(splits, key=lambda pair: 2_000_000 * freq // sum(pair))
        yield lang, " ".join(words), freq, *split, counts[
            lang, ()
        ], 2_000_000 * freq // sum(split)


def make_phrase_corpus(seed):
    """Generate documents from a small vocabulary and a few fixed phrases.

    This produces ties and overlaps at every n-gram length.
    """
    rng = random.Random(seed)
    terms = ["a", "B", "É", "é", "😀", "\ufffd"]
    terms += ["new york", "New York Times", "to be or not", "ha ha ha"]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", "\v", "\xa0", "?!"]
    return [
        (
            n,
            "".join(rng.choice(terms) + rng.choice(separators) for _ in range(150)),
            lang,
            "web",
        )
        for n, lang in enumerate(["en", "de", None, "und", ""] * 8)
    ]


@pytest.mark.parametrize(
    "rule",
    [
        CollocationConfig(min_count=5),
        CollocationConfig(
            longest=5, min_count=2, absorbing_percent=50, bucket_bytes=20_000
        ),
        CollocationConfig(min_count=3, bucket_bytes=1000),
        CollocationConfig(longest=2, min_count=1),
    ],
    ids=["usual", "hot starts", "overflowing buckets", "all pairs"],
)
def test_collocations_match_brute_force(spark, rule):
    rows = make_phrase_corpus(1) + make_edge_case_rows()
    actual = find_collocations(documents(spark, rows).repartition(4), rule)
    assert sort_rows_null_safe(actual.collect()) == sort_rows_null_safe(
        brute_force_collocations(rows, rule)
    )


def test_all_frequent_phrases_are_counted_exactly(spark):
    rows = [
        *make_phrase_corpus(2),
        (100, "ha " * 70_000, "en", "web"),
        (101, "one. word", "fr", "web"),
    ]
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in phrase_counts(rows, 4).items()
    ]
    for min_count in (3, 66_000):
        actual = count_phrases(
            documents(spark, rows), CollocationConfig(min_count=min_count)
        )
        assert sort_rows_null_safe(actual.collect()) == sort_rows_null_safe(
            row for row in expected if row[-1] >= min_count
        )


def test_rare_phrases_are_pruned_before_shuffle(spark):
    docs = documents(spark, [(n, generate_text(n, 2000)) for n in range(20)])
    windows = count_windows(docs, longest=4, min_count=30, bucket_bytes=50_000)
    num_words, num_long_windows = windows.agg(
        F.sum("count"), expr("sum(if(w3 = '', 0, count))")
    ).first()
    assert num_words == 40_000
    assert num_long_windows < num_words / 100


def test_skewed_prefix_does_not_overflow_bucket(spark):
    rows = [(n, " ".join(f"of the w{n}x{k}" for k in range(40))) for n in range(1000)]
    windows = count_windows(
        documents(spark, rows), longest=4, min_count=30, bucket_bytes=20_000
    )
    assert (
        windows.filter("w1 = 'of' AND w2 = 'the'").agg(F.sum("count")).first()[0]
        == 40_000
    )
    assert windows.count() < 1000


def test_top_collocations_are_ordered_by_score_then_count_then_bytes(spark):
    rows = make_phrase_corpus(3)
    config = CollocationConfig(min_count=2)
    rows += [
        (99, f"{word} {word}x. " * 2, "en", "web")
        for word in ("😁", "\uffee", "z", "ä")
    ]
    ordered = sorted(
        brute_force_collocations(rows, config),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    expected = [
        (lang, rank, *row[1:])
        for lang in {row[0] for row in ordered}
        for rank, row in enumerate([row for row in ordered if row[0] == lang][:40], 1)
    ]
    actual = top_collocations(find_collocations(documents(spark, rows), config), 40)
    assert sort_rows_null_safe(actual.collect()) == sort_rows_null_safe(expected)


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    base_count = 2 * 10**18
    counts = {
        "": 4 * base_count,
        "a": 3 * base_count,
        "b": 4 * base_count,
        "c": 3 * base_count + 2,
    }
    counts |= {"a b": 2 * base_count, "b c": 2 * base_count + 1, "a b c": base_count}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    schema = "lang STRING, phrase STRING, length INT, count BIGINT"
    actual = score_phrases(create_local_df(spark, rows, schema))
    # The second split scores lower, but the two tie after rounding down.
    expected = (
        "en",
        "a b c",
        base_count,
        3 * base_count,
        2 * base_count + 1,
        4 * base_count,
        399_999,
    )
    assert tuple(actual.filter("phrase = 'a b c'").first()) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ..., ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        top_collocations(find_collocations(documents(spark, rows)), 10).collect() == []
    )


def test_top_phrases_matches_duckdb(spark, data_dirs):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dirs['small']}/documents.parquet'"
    )
    expected = connection.execute(TOP_PHRASES_SQL).fetchall()
    assert expected
    assert sort_rows_null_safe(
        queries.top_phrases(spark, data_dirs["small"]).collect()
    ) == sort_rows_null_safe(expected)


@pytest.mark.parametrize(
    "settings", [{"longest": 1}, {"min_count": 0}, {"bucket_bytes": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        CollocationConfig(**settings)
