"""Tests that splitting hot keys preserves results and duplicate groups avoid a join explosion."""

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count_if,
    lit,
    spark_partition_id,
    xxhash64,
)

from papertwine import (
    MatchRule,
    NgramBlocking,
    TfidfModel,
    match_ids,
    match_rows,
    one_to_one,
)
from papertwine.metrics import get_metric
from papertwine.operators import entities, tfidf
from papertwine.operators.ranking import with_positions
from papertwine.operators.skew import (
    grid_shape,
    count_rows_per_key,
    lookup_join,
    plan_tiles,
    tiled_join,
)
from papertwine.operators.text_join import find_candidates, profile_texts
from papertwine.runtime import FORCE_SKEW_JOINS, materialize, spread
from tests.support import assert_same_rows, papers

# Large enough that enumerating all pairs between two groups would take hours.
NUM_DUPLICATES = 60_000


def make_duplicate_papers(spark, count, paper_id="format_string('%06d', id)"):
    df = spark.range(count).selectExpr(
        f"{paper_id} AS paper_id",
        "'Editorial' AS title",
        "'Bartholomew Quince' AS authors",
        "'VLDB' AS venue",
        "2000 AS pub_year",
    )
    # Materialize so the optimizer cannot constant-fold the literals out of the joins.
    return materialize(df)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_lookup_join_splits_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 90_000, 1, 9).selectExpr(
        "if(id % 30 = 0, id, 1) AS k", "hash(id) AS v"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("k").agg(F.max("v").alias("top")), ["k"], "left"
    )
    partition_sizes = count_rows_per_partition(
        joined_df.filter("coalesce(top, v) >= v")
    )
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 30_000


def test_lookup_join_splits_hot_key_in_user_created_session(spark):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOINS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 90_000, 1, 9).selectExpr(
        "if(id % 30 = 0, id, 1) AS k", "hash(id) AS v"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("k").agg(F.max("v").alias("top")), ["k"]
    )
    aggregated_df = joined_df.groupBy("k").agg(count_if(col("v") < col("top")))
    aggregated_df.collect()
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_every_hot_key_is_tiled(spark):
    key_counts_df = count_rows_per_key(
        spark.range(30_000), ["id"], lit(1000), lit(1000)
    )
    assert plan_tiles(key_counts_df).filter("_rows * _columns > 1").count() == 30_000


def test_candidates_for_single_left_text_are_spread_across_partitions(spark):
    right = spark.range(3000).selectExpr(
        "concat(repeat('stock title ', 5), id) AS text"
    )
    signatures = get_metric("levenshtein").signatures(0.9)
    profiles = profile_texts(right.limit(1), right, [], signatures)
    partition_sizes = count_rows_per_partition(
        find_candidates(*profiles, [], signatures)
    )
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1500


def test_stop_words_do_not_skew_large_vocabulary_join(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", False)
    texts_df = spark.range(3000).selectExpr("concat('the word', id) AS text")
    model = TfidfModel.fit(texts_df)
    expected = model.transform(texts_df).collect()
    spread_spy = Mock(side_effect=spread)
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(tfidf, "spread", spread_spy)
    assert_same_rows(model.transform(texts_df), expected)
    assert max(count_rows_per_partition(spread_spy.call_args.args[0])) < 2400


def test_tiled_join_returns_each_pair_once(spark):
    left = spark.range(3000).selectExpr("if(id < 2500, 0, id) AS k", "id AS a")
    right = spark.range(3000).selectExpr("if(id < 1100, 0, id) AS k", "id AS b")
    grids_df = plan_tiles(count_rows_per_key(left, ["k"], F.count("*"), F.count("*")))
    checksum_aggs = F.count("*"), bit_xor(xxhash64("k", "a", "b"))
    assert grids_df.count() == 1
    assert_same_rows(
        tiled_join(left, right, ["k"], grids_df).agg(*checksum_aggs),
        left.join(right, "k").agg(*checksum_aggs),
    )


def test_matches_of_identical_rows_are_spread_across_partitions(spark):
    duplicates_df = make_duplicate_papers(spark, 5000, paper_id="'one id'")
    partition_sizes = count_rows_per_partition(match_rows(duplicates_df, duplicates_df))
    assert sum(partition_sizes) == 5000 * 5000
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize(
    "rows", [(10**9, 10**9), (10**12, 1), (0, 5000), (10**7, 10**4)]
)
def test_grid_size_is_at_most_twice_max_tiles(spark, rows):
    height, width = (
        spark.range(1).select(grid_shape(*map(lit, rows), max_tiles=1000)).first()
    )
    assert 1 < height * width <= 2000


def test_group_positions_accumulate_across_partitions(spark):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 9 = 0, 'cold', 'hot') AS g", "id", "id % 4 AS w"
    )
    ranked_rows = with_positions(skewed_df, ["g"], ["id"], col("w")).collect()
    assert len(ranked_rows) == 900
    for row in ranked_rows:
        group = [other for other in ranked_rows if other.g == row.g]
        assert row.position == sum(other.w for other in group if other.id < row.id)
        assert row.group_weight == sum(other.w for other in group)


@pytest.mark.parametrize(
    "blocking", [NgramBlocking(max_block_size=20), NgramBlocking(length=30)]
)
def test_duplicates_outside_any_block_are_not_matched(spark, blocking):
    duplicates_df = make_duplicate_papers(spark, NUM_DUPLICATES)
    assert (
        match_ids(duplicates_df, duplicates_df, MatchRule(ngrams=blocking)).count() == 0
    )


def test_duplicates_form_one_fully_connected_entity(spark):
    duplicates_df = make_duplicate_papers(spark, NUM_DUPLICATES)
    audit_df = entities.audit_entities(duplicates_df, duplicates_df)
    assert_same_rows(
        audit_df,
        [("left:000000", NUM_DUPLICATES, NUM_DUPLICATES, NUM_DUPLICATES**2, 1.0, 1.0)],
    )


def test_near_duplicates_form_one_entity(spark):
    near_duplicates_df = make_duplicate_papers(spark, NUM_DUPLICATES // 3).withColumn(
        "title", concat(lit("A stock title of some length, issue "), "paper_id")
    )
    entities_df = (
        entities.resolve_entities(near_duplicates_df, near_duplicates_df)
        .groupBy("entity_id", "entity_size")
        .count()
    )
    assert_same_rows(
        entities_df, [("left:000000", 2 * NUM_DUPLICATES // 3, 2 * NUM_DUPLICATES // 3)]
    )


def test_one_to_one_matches_duplicates_in_id_order(spark):
    links_df = one_to_one(
        make_duplicate_papers(spark, NUM_DUPLICATES),
        make_duplicate_papers(spark, NUM_DUPLICATES - 1),
        max_tangle_rows=0,
    )
    assert (
        links_df.count()
        == links_df.filter("left_id = right_id").count()
        == NUM_DUPLICATES - 1
    )
