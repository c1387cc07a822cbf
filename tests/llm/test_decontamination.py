"""Tests for block-max WAND against exhaustive scoring, and for leak detection on synthetic data."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from papertwine.llm import arrays
from papertwine.llm.bm25 import K1, B, Bm25Index
from papertwine.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, read
from papertwine.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    split_items,
    find_unsearchable_items,
)
from papertwine.llm.queries import benchmark_leaks
from papertwine.runtime import create_local_df
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

QUESTIONS = [generate_text(f"q{n}", 30) for n in range(12)]
ANSWERS = [generate_text(f"a{n}", 10) for n in range(12)]
LONG_QUESTION = generate_text("essay", 700)


def items(spark, extra_rows=()):
    rows = [
        *zip(range(12), QUESTIONS, ANSWERS, strict=True),
        (12, LONG_QUESTION, "Paris"),
        *extra_rows,
    ]
    schema = "item_id BIGINT, question STRING, answer STRING"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def embed_leaked_text(seed, leaked_text):
    return f"{generate_text(seed, 37 * seed)} {leaked_text} {generate_text(-seed, 90)}"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(threshold)
    zipf_weights = [1 / (term + 1) for term in range(60)]
    entries = [
        rng.choices(range(60), zipf_weights, k=rng.randint(1, 12)) for _ in range(70)
    ]
    entries.append(list(range(60)))
    queries = [
        sorted(set(rng.choices(range(60), zipf_weights, k=n % 40))) for n in range(400)
    ]
    idf = np.array([rng.uniform(0.1, 5) for _ in range(60)])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / 7)
        weights = {
            t: idf[t] * n * (K1 + 1) / (n + length_norm)
            for t, n in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            score = sum(weights.get(term, 0) for term in terms) / sum(weights.values())
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    entry_ids = arrays.segment_ids(arrays.lengths_to_offsets(list(map(len, entries))))
    index = Bm25Index(np.concatenate(entries), entry_ids, idf, mean_length=7)
    query_offsets = arrays.lengths_to_offsets(list(map(len, queries)))
    actual = list(index.search(np.array(sum(queries, [])), query_offsets, threshold))
    assert len(actual) == len(expected) > 0
    assert {hit[:2]: hit[2] for hit in actual} == pytest.approx(expected)


@pytest.mark.parametrize("max_index_words", [2_000_000, 500])
def test_detects_injected_leaks_regardless_of_index_sharding(spark, max_index_words):
    item_texts = [
        f"{question} {answer}"
        for question, answer in zip(QUESTIONS, ANSWERS, strict=True)
    ]
    texts = [
        item_texts[0],
        embed_leaked_text(1, item_texts[1].upper().replace(" ", "!! | ")),
        embed_leaked_text(2, QUESTIONS[2]),
        embed_leaked_text(3, replace_random_words(item_texts[3], 3, 3)),
        embed_leaked_text(4, " ".join(sorted(item_texts[4].split()))),
        embed_leaked_text(
            5, f"{item_texts[5]}\n{generate_text(5, 9000)}\n{item_texts[6]}"
        ),
        embed_leaked_text(6, f"{LONG_QUESTION} Paris."),
        embed_leaked_text(7, "Paris"),
    ]
    config = LeakConfig(max_index_words=max_index_words)
    actual = dict(
        find_leaks(
            documents(spark, list(enumerate(texts))), items(spark), config
        ).collect()
    )
    leaked_ids = [[leak.item_id for leak in actual[n]] for n in range(len(texts))]
    assert leaked_ids == [[0], [1], [2], [3], [], [5, 6], [12], []]
    assert actual[0][0][1:] == (1, 1, 1, 0, len(item_texts[0]))
    assert (actual[2][0].question_overlap, actual[2][0].answer_overlap) == (1, 0)
    assert [texts[5][leak.start : leak.end] for leak in actual[5]] == item_texts[5:7]


@pytest.mark.parametrize("field", ["question", "answer"])
def test_detects_question_only_and_answer_only_leaks(spark, data_dirs, field):
    unbalanced_items = [
        (100, generate_text("q", 8), generate_text("a", 200)),
        (101, generate_text("Q", 200), generate_text("A", 8)),
    ]
    sample_items = split_items(read(spark, data_dirs["small"], "benchmark"))
    benchmark = sample_items.union(
        items(spark, unbalanced_items)
        .filter("item_id >= 100")
        .select(sample_items.columns)
    )
    rows = [
        (item.item_id, embed_leaked_text(item.item_id % 5, item[field]))
        for item in benchmark.collect()
    ]
    actual = find_leaks(documents(spark, rows), benchmark).collect()
    assert sort_rows_null_safe(
        (row.doc_id, leak.item_id) for row in actual for leak in row.leaks
    ) == sort_rows_null_safe((item_id, item_id) for item_id, _ in rows)


@pytest.mark.parametrize("length", [13, 40, 50])
def test_detects_long_excerpt_at_any_offset(spark, length):
    words = LONG_QUESTION.split()
    starts = range(100, 140)
    rows = [
        (start, embed_leaked_text(start % 7, " ".join(words[start : start + length])))
        for start in starts
    ]
    rows += [
        (
            -start,
            embed_leaked_text(
                start % 7, f"quote {' '.join(words[start : start + 12])} end"
            ),
        )
        for start in starts
    ]
    actual = find_leaks(documents(spark, rows), items(spark)).collect()
    assert {row.doc_id for row in actual if row.leaks} == set(starts)
    assert {leak.score for row in actual for leak in row.leaks} == {1}


def test_excerpt_can_span_question_and_answer_but_not_documents(spark):
    words = [f"word{n}" for n in range(59)]
    same_text_items = [
        (split, " ".join(words[:split]), " ".join(words[split:])) for split in (30, 57)
    ]
    excerpts = [" ".join(words[start : start + 13]) for start in range(47)]
    texts = [
        embed_leaked_text(start % 7, excerpt) for start, excerpt in enumerate(excerpts)
    ]
    texts += [" ".join(words[:7]), " ".join(words[7:14])]
    docs = documents(spark, list(enumerate(texts)))
    actual = find_leaks(docs, items(spark, same_text_items)).collect()
    assert sort_rows_null_safe(
        (leak.item_id, texts[doc_id][leak.start : leak.end])
        for doc_id, leaks in actual
        for leak in leaks
    ) == sort_rows_null_safe(
        (split, excerpt) for split in (30, 57) for excerpt in excerpts
    )


def test_detects_leaks_in_scripts_without_spaces(spark):
    # Synthetic benchmark items in Chinese and Japanese.
    cjk_items = [(30, "世界上最长的河流是哪一条？", "一般认为是尼罗河。")]
    cjk_items += [(31, "いちばん高い山は何ですか", "富士山3776m")]
    texts = [
        f"今天的题目如下{question}{answer}谢谢大家" for _, question, answer in cjk_items
    ]
    actual = find_leaks(
        documents(spark, list(enumerate([*texts, "河流"]))), items(spark, cjk_items)
    )
    assert [
        (leak.item_id, texts[doc_id][leak.start : leak.end])
        for doc_id, leaks in sorted(actual.collect())
        for leak in leaks
    ] == [
        (item_id, question + answer.rstrip("。"))
        for item_id, question, answer in cjk_items
    ]


def test_reports_items_too_short_to_search(spark, caplog):
    benchmark = items(spark, [(20, None, None), (21, "Why?", "Just because.")])
    find_leaks(documents(spark, []), benchmark)
    assert "2 items are too short" in caplog.text
    assert sort_rows_null_safe(
        find_unsearchable_items(benchmark).select("item_id").collect()
    ) == [(20,), (21,)]


def test_leaks_match_brute_force(spark):
    def find_matches(words, text, ngram_size):
        ngrams = {
            n: " ".join(words[n : n + ngram_size])
            for n in range(len(words) - ngram_size + 1)
        }
        return {
            n + offset
            for n in ngrams
            if f" {ngrams[n]} " in text
            for offset in range(ngram_size)
        }

    def detect_leak(question, answer, text):
        positions = find_matches(question, text, 4) | {
            len(question) + n for n in find_matches(answer, text, 4)
        }
        positions |= find_matches(question + answer, text, 13)
        question_hits = sum(pos < len(question) for pos in positions)
        overlaps = question_hits / len(question), (
            len(positions) - question_hits
        ) / len(answer)
        has_long_run = any(
            positions >= set(range(start, start + 13)) for start in positions
        )
        return (
            overlaps
            if len(positions) >= 8 and (has_long_run or max(overlaps) >= 0.5)
            else None
        )

    rng, texts = random.Random(0), []
    for n in range(240):
        words = replace_random_words(
            f"{QUESTIONS[n % 12]} {ANSWERS[n % 12]}", n, rng.randrange(9)
        ).split()
        texts.append(
            embed_leaked_text(
                n % 5, " ".join(words[rng.randrange(30) :][: rng.randint(5, 40)])
            )
        )
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, text in enumerate(texts)
        for item_id in range(12)
        if (
            overlaps := detect_leak(
                QUESTIONS[item_id].split(), ANSWERS[item_id].split(), f" {text} "
            )
        )
    ]
    actual = find_leaks(
        documents(spark, list(enumerate(texts))), items(spark)
    ).collect()
    assert 50 < len(expected) < 200
    assert sort_rows_null_safe(
        (doc_id, leak[0], *leak[2:4]) for doc_id, leaks in actual for leak in leaks
    ) == sort_rows_null_safe(expected)


def test_detects_item_larger_than_index_shard(spark):
    docs = documents(spark, [(1, LONG_QUESTION)])
    long_item = items(spark).filter("item_id = 12")
    (leak,) = find_leaks(docs, long_item, LeakConfig(max_index_words=300)).first().leaks
    assert leak.question_overlap == 1


def test_leaks_match_substring_search_on_sample_data(spark, data_dirs):
    def read_normalized(table_name):
        rows = read(spark, data_dirs["small"], table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "
            for row in rows
        }

    docs = read_normalized("documents")
    benchmark = read_normalized("benchmark")
    expected = {
        (d, i)
        for d, text in docs.items()
        for i, item in benchmark.items()
        if item in text
    }
    actual = benchmark_leaks(spark, data_dirs["small"]).collect()
    assert len(actual) == len(docs)
    assert (
        {(row.doc_id, leak.item_id) for row in actual for leak in row.leaks}
        == expected
        != set()
    )
    assert {row.doc_id for row in actual if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }


def test_handles_edge_case_documents_and_items(spark):
    duplicate_text = make_edge_case_rows()[4][1]
    shared_text = make_edge_case_rows()[6][1]
    edge_case_items = [
        (20, None, None),
        (21, "", "short"),
        (22, duplicate_text, None),
        (22, duplicate_text, None),
    ]
    benchmark = items(
        spark, [*edge_case_items, (23, duplicate_text, ""), (None, None, shared_text)]
    )
    docs = documents(spark, make_edge_case_rows())
    actual = find_leaks(docs, benchmark).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert sort_rows_null_safe(
        (row.doc_id, leak.item_id) for row in actual for leak in row.leaks
    ) == sort_rows_null_safe(
        [(5, 22), (5, 23)] * 2 + [(6, None), (6, None), (None, None)]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert (clean_docs.columns, clean_docs.count()) == (
        DOCUMENT_COLUMNS,
        len(make_edge_case_rows()) - 5,
    )


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    rows = [(1, "Who? And why? Because."), (2, "a b\nc d e"), (3, None), (4, "")]
    assert sort_rows_null_safe(
        split_items(create_local_df(spark, rows, SCHEMAS["benchmark"])).collect()
    ) == [
        (1, "Who? And why?", " Because."),
        (2, "a b c", "d e"),
        (3, None, None),
        (4, "", ""),
    ]


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    assert find_leaks(documents(spark, []), items(spark)).collect() == []
    assert find_leaks(
        documents(spark, [(1, "text")]), items(spark).limit(0)
    ).first() == (1, [])
