"""Test suffix array construction and exact substring deduplication against brute force."""

import hashlib
import os
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from papertwine.llm.corpus import DOCUMENT_COLUMNS, read
from papertwine.llm.queries import repeated_bytes
from papertwine.llm.repeats import PartitionConfig, find_repeats, remove_repeats
from papertwine.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)


def brute_force_repeats(rows, width):
    """Return ``doc_id, n_bytes, spans, kept`` by matching byte windows against all earlier documents."""
    seen, results = set(), []
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, doc_rows in groupby(sorted_rows, key=lambda row: row[0]):
        bodies = [(row[1] or "").encode() for row in doc_rows]
        for body in bodies:
            repeat_mask = bytearray(len(body))
            for start in range(len(body) - width + 1):
                if body[start : start + width] in seen:
                    repeat_mask[start : start + width] = b"\1" * width
            spans = [run.span() for run in re.finditer(b"\1+", repeat_mask)]
            kept_bytes = bytes(
                byte
                for byte, is_repeat in zip(body, repeat_mask, strict=True)
                if not is_repeat
            )
            results.append((doc_id, len(body), spans, kept_bytes))
        for body in bodies:
            seen.update(
                body[start : start + width] for start in range(len(body) - width + 1)
            )
    return results


def assert_matches_brute_force(spark, rows, width, config=PartitionConfig()):
    actual = find_repeats(documents(spark, rows), width, config).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        brute_force_repeats(rows, width)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60), st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = bytes(values)
    suffix_array = build_suffix_array(np.array(values, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text)))
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        build_lcp_array(np.array(values, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_matches_brute_force_on_sample_data(spark, data_dirs):
    rows = read(spark, data_dirs["small"], "documents").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert sort_rows_null_safe(
        repeated_bytes(spark, data_dirs["small"]).collect()
    ) == sort_rows_null_safe(expected)


def test_edge_case_rows(spark):
    assert_matches_brute_force(
        spark, [*make_edge_case_rows(), (11, "y" + "x" * 70), (12, "\0" * 50)], 50
    )


def test_matches_respect_document_boundaries_and_min_length(spark):
    text = generate_text(1, 40, "abcdefg")
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text),
        (4, text[:49]),
        (5, text[7:57]),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [2, 9, 50])
def test_splitting_skewed_anchors_preserves_results(spark, width):
    passage = generate_text("hot", 30)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {replace_random_words(passage, n, n % 3)} {generate_text(-n, 9)}",
        )
        for n in range(150)
    ]
    config = PartitionConfig(shard_bytes=4000, bucket_bytes=2000, split_above=3)
    assert_matches_brute_force(spark, rows, width, config)


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_text_is_shuffled_once(spark, data_dirs):
    result = find_repeats(read(spark, data_dirs["tiny"], "documents"))
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_remove_repeats_respects_utf8_character_boundaries(spark):
    passage = generate_text(2, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"one ©{passage}è two"),
        (3, f"{passage}\n"),
        (4, None),
    ]
    cleaned_df = remove_repeats(documents(spark, [*rows, (5, "")]))
    assert cleaned_df.columns == DOCUMENT_COLUMNS
    assert sort_rows_null_safe(
        cleaned_df.select("doc_id", "text", "n_chars").collect()
    ) == [
        (1, rows[0][1], len(rows[0][1])),
        (2, "one  two", 8),
        (4, None, 0),
        (5, "", 0),
    ]
