"""Test quality rules against brute force, and likelihood ratio scoring on held-out labels."""

import math
import re
from collections import Counter
from itertools import zip_longest

import pytest

from papertwine.llm.corpus import WORD_PATTERN, held_out, read
from papertwine.llm.quality import fit_quality_model, score_quality
from papertwine.llm.queries import quality_verdicts
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_quality_signals(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_rules_on_sample_data(spark, data_dirs):
    rows = read(spark, data_dirs["small"], "documents").collect()
    scored_rows = quality_verdicts(spark, data_dirs["small"]).collect()
    assert sort_rows_null_safe(row[:7] for row in scored_rows) == sort_rows_null_safe(
        reference_quality_signals(*row[:2]) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_rules_on_edge_case_rows_without_trusted_documents(spark):
    boundary_text = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    rows = [
        *make_edge_case_rows(),
        (20, boundary_text),
        (21, boundary_text.replace(" 7", "")),
        (22, "a " * 6),
    ]
    docs = documents(spark, rows)
    scored_rows = score_quality(docs, fit_quality_model(docs, docs.limit(0))).collect()
    assert sort_rows_null_safe(row[:7] for row in scored_rows) == sort_rows_null_safe(
        reference_quality_signals(*row[:2]) for row in rows
    )
    assert all(
        row.kept != row.base_failed and row.log_ratio == 0 for row in scored_rows
    )


def test_log_ratio_is_the_mean_over_unigrams_and_bigrams(spark):
    texts = [generate_text(n, 30 + n, "ab") for n in range(4)] + ["buy | now | " * 9]
    doc_ngrams = [
        [*words, *zip_longest(words, words[1:])] for words in map(str.split, texts)
    ]
    target_counts = Counter(doc_ngrams[0] + doc_ngrams[1])
    raw_counts = Counter(sum(doc_ngrams, []))
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (target_counts[ngram] + 4) / (raw_counts[ngram] * target_fraction + 4)
            )
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in doc_ngrams
    ]
    docs = documents(spark, list(enumerate(texts)))
    trusted_df = docs.filter("doc_id < 2")
    scored_df = score_quality(
        docs, fit_quality_model(docs, trusted_df.union(trusted_df))
    ).sort("doc_id")
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_predicts_held_out_labels(spark, data_dirs):
    docs, labels = (
        read(spark, data_dirs["small"], name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("quality = 1").filter(~held_out()))
    scored_rows = (
        score_quality(docs, model).join(labels.filter(held_out()), "doc_id").collect()
    )
    high_quality_kept = [
        row.kept for row in scored_rows if row.quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in scored_rows if not row.quality]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_quality_model(docs, docs)).collect() == []
