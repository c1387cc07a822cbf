"""Test the MinHash join against a brute-force all-pairs comparison."""

import re
from itertools import combinations

import pytest

from papertwine.llm import jaccard_join
from papertwine.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read
from papertwine.llm.jaccard_join import (
    LshBanding,
    JaccardJoin,
    JaccardConfig,
    drop_near_duplicates,
)
from papertwine.llm.queries import near_duplicate_classes
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)


def ngrams(text):
    words = re.findall(WORD_PATTERN, text or "")
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_links(rows):
    ngram_sets = [ngrams(row[1]) for row in rows]
    for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2):
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            overlap = len(a & b)
            if 5 * overlap >= 4 * (len(a) + len(b) - overlap):
                yield i, j, overlap / (len(a) + len(b) - overlap)


def brute_force_clusters(rows):
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j, _ in brute_force_links(rows):
        degrees[i] += 1
        degrees[j] += 1
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    member_ids = [
        [rows[n][0] for n in cluster if rows[n][0] is not None] for cluster in clusters
    ]
    return [
        (row[0], min(member_ids[n], default=None), degrees[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicates():
    """Build a large cluster, a chain where only adjacent texts are similar, and unrelated texts."""
    base = generate_text("base", 120)
    chain = [generate_text("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [replace_random_words(base, n, 1 + n % 3) for n in range(60)] + chain
    return list(enumerate(texts + [generate_text(n, 50) for n in range(10)]))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = JaccardConfig(threshold, recall=recall).banding()
    assert banding.bands * banding.rows <= 256
    smaller_banding = LshBanding(banding.bands - 1, banding.rows)
    assert banding.recall(threshold) >= recall > smaller_banding.recall(threshold)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="threshold"):
        JaccardConfig(threshold=0)
    with pytest.raises(ValueError, match="no banding"):
        JaccardConfig(threshold=0.01).banding()


def test_clusters_match_brute_force_on_sample_data(spark, data_dirs):
    rows = read(spark, data_dirs["small"], "documents").collect()
    actual = near_duplicate_classes(spark, data_dirs["small"]).collect()
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        brute_force_clusters(rows)
    )


@pytest.mark.parametrize("block_bytes", [2 << 20, 8000])
def test_finds_each_pair_once_regardless_of_block_size(spark, block_bytes):
    distinct_rows = make_near_duplicates()
    rows = distinct_rows + [(100 + n, distinct_rows[n % 4][1]) for n in range(20)]
    join = JaccardJoin(documents(spark, rows), JaccardConfig(block_bytes=block_bytes))
    assert sort_rows_null_safe(join.pairs().collect()) == sort_rows_null_safe(
        brute_force_links(distinct_rows)
    )
    assert sort_rows_null_safe(
        join.classes().drop("copy_of").collect()
    ) == sort_rows_null_safe(brute_force_clusters(rows))


def test_splits_group_across_partitions_even_if_it_fits_one_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MIN_BLOCK_TEXTS", 5)
    # These texts differ only in whitespace, so they share the same group leader.
    rows = [(n, generate_text("base", 50) + " " * n) for n in range(40)]
    pairs_df = (
        JaccardJoin(documents(spark, rows))
        .pairs()
        .selectExpr("*", "spark_partition_id()")
    )
    actual = pairs_df.collect()
    assert sort_rows_null_safe(row[:3] for row in actual) == sort_rows_null_safe(
        brute_force_links(rows)
    )
    assert len({row[3] for row in actual}) > 1


def test_preclustering_large_group_preserves_deduplication_result(spark):
    rows = make_near_duplicates()
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JaccardConfig(block_bytes=3000)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {r[1] for r in brute_force_clusters(rows)}
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [(n, " ".join(words[:length])) for n, length in enumerate([14, 12, 10])]
    assert sort_rows_null_safe(
        JaccardJoin(documents(spark, rows)).pairs().collect()
    ) == [(0, 1, 0.8)]


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "short"), (21, None), (22, "short text")]
    actual = JaccardJoin(documents(spark, rows)).classes().drop("copy_of").collect()
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        brute_force_clusters(rows)
    )


def test_keeps_one_document_per_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "short"),
        (21, None),
        (0, replace_random_words(make_edge_case_rows()[9][1], 0, 50)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == DOCUMENT_COLUMNS
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -10,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
        21,
    ]


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []
