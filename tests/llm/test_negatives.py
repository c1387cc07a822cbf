"""Test tree-based hard negative mining against brute-force scoring."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from papertwine.llm import gnat, queries
from papertwine.llm.corpus import SCHEMAS, read
from papertwine.llm.negatives import DEFAULT_CONFIG, MiningConfig, mine_hard_negatives
from papertwine.llm.vector_index import VectorIndex
from papertwine.runtime import create_local_df
from tests.llm.made_up import sort_rows_null_safe

CONFLICTING_COLUMNS = "vector is_anchor row cell shard away windows score rank anchor_id low place".split()
# Force many small shards and deep trees.
SMALL_SHARD_RULE = replace(DEFAULT_CONFIG, shard_values=150, leaf_rows=3)


def brute_force_negatives(rows, anchor_stride, config):
    valid_rows = {}
    for vec_id, values, label in rows:
        if None not in (vec_id, values, label) and all(
            value is not None and math.isfinite(value) for value in values
        ):
            row = label, [math.floor(config.scale * value) for value in values]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, valid_rows[n][1], strict=False))
            for n in valid_rows
        }
        ranked_ids = sorted(scores.keys() - {anchor}, key=lambda n: (-scores[n], n))
        negative_ids = [n for n in ranked_ids if valid_rows[n][0] != anchor_label]
        for positive in [n for n in ranked_ids if valid_rows[n][0] == anchor_label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            candidate_ids = [n for n in negative_ids if low <= 100 * scores[n] <= high]
            for rank, negative in enumerate(candidate_ids[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def assert_matches_brute_force(spark, rows, anchor_stride, config):
    embeddings_df = create_local_df(spark, rows, SCHEMAS["embeddings"])
    extra_columns_df = embeddings_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    triples_df = mine_hard_negatives(
        extra_columns_df, col("vec_id") % anchor_stride == 0, config
    )
    expected = sort_rows_null_safe(
        brute_force_negatives(embeddings_df.collect(), anchor_stride, config)
    )
    assert expected
    assert sort_rows_null_safe(triples_df.collect()) == expected


def make_clustered_vectors(seed, count, dims, noise_std):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dims))
    vectors = centroids[rng.integers(12, size=count)] + noise_std * rng.normal(
        size=(count, dims)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_labelled_rows(vectors):
    return [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]


@pytest.mark.parametrize(
    "rule", [DEFAULT_CONFIG, SMALL_SHARD_RULE], ids=["standard", "fine"]
)
def test_matches_brute_force_on_unnormalized_vectors(spark, rule):
    vectors = make_clustered_vectors(0, 900, 5, 0.3) * np.random.default_rng(1).uniform(
        0.2, 3, (900, 1)
    )
    assert_matches_brute_force(spark, make_labelled_rows(vectors), 10, rule)


def test_tied_scores_and_many_duplicate_vectors(spark):
    quantized = np.round(make_clustered_vectors(2, 900, 4, 0.5) * 3) / 256
    quantized[::3] = quantized[0]
    rows = [(n, vector, n % 4) for n, vector in enumerate(quantized.tolist())]
    assert_matches_brute_force(
        spark, rows, 25, replace(SMALL_SHARD_RULE, shard_values=60, high_percent=100)
    )


def test_edge_case_rows(spark):
    vector = [0.5, 0.25, -0.5]
    rows = make_labelled_rows(make_clustered_vectors(3, 60, 3, 1.0))
    rows += [
        (None, vector, 1),
        (100, None, 1),
        (101, vector, None),
        (102, [0.5, None, 0.5], 1),
    ]
    rows += [
        (103, [math.nan, 0.0], 1),
        (104, [math.inf, 0.0], 1),
        (105, [-math.inf, 0.0], 1),
    ]
    rows += [
        (110, [], 0),
        (112, [0.0] * 3, 1),
        (114, [0.9], 2),
        (116, [*vector, 0.7], 2),
    ]
    rows += [
        (120, vector, 1),
        (120, vector, 1),
        (122, vector, 2),
        (122, [-0.5, 0.1, 0.1], 0),
        (-2, vector, -7),
    ]
    assert_matches_brute_force(spark, rows, 2, SMALL_SHARD_RULE)


def test_scores_are_exact_beyond_double_precision(spark):
    config = replace(SMALL_SHARD_RULE, scale=2**30 + 1)
    assert_matches_brute_force(
        spark, make_labelled_rows(make_clustered_vectors(4, 200, 6, 0.4)), 10, config
    )


def test_rejects_scores_that_overflow_int64(spark):
    embeddings_df = create_local_df(spark, [(0, [1e30], 1)], SCHEMAS["embeddings"])
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(embeddings_df, lit(True))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]], ids=len
)
def test_returns_no_triples_without_rows_positives_or_anchors(spark, rows):
    assert (
        queries.training_triples(
            create_local_df(spark, rows, SCHEMAS["embeddings"])
        ).collect()
        == []
    )


def test_matches_brute_force_on_sample_data(spark, data_dirs):
    embeddings_df = read(spark, data_dirs["small"], "embeddings")
    expected = sort_rows_null_safe(
        brute_force_negatives(embeddings_df.collect(), 100, DEFAULT_CONFIG)
    )
    assert (
        sort_rows_null_safe(queries.training_triples(embeddings_df).collect())
        == expected
    )


def test_tree_search_prunes_most_of_a_clustered_shard():
    vectors = np.floor(256 * make_clustered_vectors(5, 20_000, 16, 0.1)).astype(
        np.int64
    )
    sphere = gnat.Sphere(16, float((vectors**2).sum(axis=1).max()))
    ids = np.arange(len(vectors))
    arrow_vectors = pa.array(vectors.tolist())
    tree = gnat.Tree(sphere, ids, ids % 2, sphere.points(arrow_vectors), leaf_rows=64)
    anchor_ids = ids[:100]
    low = np.full(100, 20_000)
    high = np.full(100, 64_500)
    windows = gnat.ScoreWindows(
        anchor_ids,
        anchor_ids % 2,
        sphere.queries(arrow_vectors[:100]),
        anchor_ids,
        low,
        high,
    )
    search = gnat.TopKSearch(tree, windows, 10, same_label=False)
    for anchor, scores in enumerate(vectors[:100] @ vectors.T):
        candidate_ids = ids[
            (ids % 2 != anchor % 2) & (scores >= low[0]) & (scores <= high[0])
        ]
        assert (
            search.ids[anchor].tolist()
            == sorted(candidate_ids, key=lambda n: (-scores[n], n))[:10]
        )
    assert search.scored < len(anchor_ids) * len(vectors) / 4


def test_routes_anchors_only_to_cells_within_search_range(spark):
    vectors = np.floor(256 * make_clustered_vectors(6, 1200, 16, 0.05)).astype(int)
    vectors_df = create_local_df(
        spark,
        make_labelled_rows(vectors),
        "vec_id LONG, vector ARRAY<LONG>, label LONG",
    )
    windows_df = vectors_df.selectExpr(
        "vec_id AS anchor_id", "0L window_id", "62000L low", "70000L high"
    )
    num_routes = VectorIndex(vectors_df).routes(vectors_df, windows_df).count()
    assert len(vectors) <= num_routes < len(vectors) * gnat.FAN_OUT / 4


@pytest.mark.parametrize("settings", [{"negatives": 0}, {"low_percent": 95}], ids=str)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MiningConfig(**settings)
