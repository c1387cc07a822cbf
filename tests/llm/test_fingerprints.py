"""Tests that subtracting fingerprints recovers the exact paragraph-level diff of two texts."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql.functions import col, inline, lit

from papertwine.functions.text import WHITE_SPACE
from papertwine.llm.fingerprints import Fingerprinter
from papertwine.llm.queries import version_similarity
from papertwine.runtime import create_local_df
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FINGERPRINTER = Fingerprinter()
VERSIONS_SCHEMA = "doc_id BIGINT, text STRING, edited STRING, next STRING"


def compute_hashes(text):
    paragraphs = {line.strip(WHITE_SPACE) for line in (text or "").split("\n")} - {""}
    # Spark's xxhash64 uses seed 42.
    hashes = (xxhash.xxh64(paragraph.encode(), 42).digest() for paragraph in paragraphs)
    return {int.from_bytes(value, signed=True) for value in hashes}


def likeness(old, new):
    old = compute_hashes(old)
    new = compute_hashes(new)
    return len(old & new) / len(old | new) if old | new else 1.0


def make_revision_pair(seed, num_shared, num_removed, num_added):
    lines = [
        generate_text(f"{seed}/{n}", 4) + f" {n}"
        for n in range(num_shared + num_removed + num_added)
    ]
    new_lines = lines[num_removed:]
    random.Random(seed).shuffle(new_lines)
    return "\n".join(lines[: num_removed + num_shared]), "\n".join(new_lines)


def compare(spark, pairs, fingerprinter=FINGERPRINTER):
    """Return ``(diff with retries, diff from fingerprints only)`` for each pair of texts."""
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_local_df(spark, indexed_pairs, "n INT, a STRING, b STRING")
    versions = df.select(
        "n", *(fingerprinter.version(col(name)).alias(name) for name in "ab")
    )
    with_retry = fingerprinter.compare(col("a"), col("b"))
    no_retry = fingerprinter.subtract(
        *(fingerprinter.fingerprint(col(name)) for name in "ab")
    )
    return [
        row[1:] for row in sorted(versions.select("n", with_retry, no_retry).collect())
    ]


def assert_recovers_diff(diff, old, new):
    assert diff.removed == sorted(compute_hashes(old) - compute_hashes(new))
    assert diff.added == sorted(compute_hashes(new) - compute_hashes(old))
    assert diff.likeness == pytest.approx(likeness(old, new))


@pytest.mark.parametrize("width", [1, 16])
def test_recovers_arbitrary_diffs(spark, width):
    rng = random.Random(width)
    pairs = [
        make_revision_pair(n, *(rng.randrange(40) for _ in range(3))) for n in range(60)
    ]
    pairs += [make_revision_pair("few", 5, a, b) for a in range(3) for b in range(3)]
    results = compare(spark, pairs, Fingerprinter(width))
    for (with_retry, no_retry), pair in zip(results, pairs, strict=True):
        assert_recovers_diff(with_retry, *pair)
        assert no_retry == (with_retry if with_retry.width == width else None)


def test_table_width_scales_with_diff_size_not_text_length(spark):
    pairs = [
        make_revision_pair("long", 20_000, 2, 3),
        make_revision_pair("rewritten", 10, 3000, 2000),
    ]
    (small_diff, small_no_retry), (large_diff, large_no_retry) = compare(spark, pairs)
    assert_recovers_diff(small_no_retry, *pairs[0])
    assert_recovers_diff(large_diff, *pairs[1])
    assert (small_diff.width, large_diff.width, large_no_retry) == (32, 8192, None)


def test_fingerprint_depends_only_on_set_of_trimmed_paragraphs(spark):
    texts = ["one\ntwo", " two\r\n\n\none\t\ntwo\n", "one two", "", None, " \n "]
    df = create_local_df(spark, zip(texts), "text STRING")
    fingerprint = FINGERPRINTER.fingerprint(FINGERPRINTER.version(col("text")))
    fingerprints = [row[0] for row in df.select(fingerprint).collect()]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3:] == ["[]"] * 3


def test_recovered_digests_map_to_source_paragraphs(spark):
    fingerprinter = Fingerprinter(separator=r"\n\s*\n")
    old = "kept\nas it is\n\ngone\nfor good"
    new = "brand new\n\nkept\nas it is"
    ((diff, _),) = compare(spark, [(old, new)], fingerprinter)
    paragraphs = (
        spark.range(1)
        .select(inline(fingerprinter.paragraphs(lit(f"{old}\n\n{new}"))))
        .collect()
    )
    assert [dict(paragraphs)[digest] for digest in diff.removed + diff.added] == [
        "gone\nfor good",
        "brand new",
    ]


def test_computes_similarity_for_edge_case_rows(spark):
    texts = [(doc_id, text) for doc_id, text, *_ in make_edge_case_rows()]
    rows = [
        (doc_id, text, text and f"{text}\nan afterword", texts[i - 1][1])
        for i, (doc_id, text) in enumerate(texts)
    ]
    actual = version_similarity(
        with_conflicting_columns(create_local_df(spark, rows, VERSIONS_SCHEMA))
    ).collect()
    for row, (doc_id, text, edited_text, next_text) in zip(actual, rows, strict=True):
        assert (row.doc_id, row.n_chars) == (doc_id, len(text or ""))
        assert (
            row.edited_sha256
            == hashlib.sha256((edited_text or "").encode()).hexdigest()
        )
        assert row.near_edited == likeness(text, edited_text)
        assert row.near_next == likeness(text, next_text)
        assert (row.fingerprint == row.edited_fingerprint) == (not text)


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['tiny']}/documents.parquet")
    result = version_similarity(
        docs.withColumns({"edited": col("text"), "next": col("lang")})
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert result.where("near_edited = 1").count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert (
        version_similarity(create_local_df(spark, [], VERSIONS_SCHEMA)).collect() == []
    )


def test_rejects_out_of_range_width():
    with pytest.raises(ValueError, match="width"):
        Fingerprinter(0)
