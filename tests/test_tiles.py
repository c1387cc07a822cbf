"""Large searches partition texts into tiles and return the same results as untiled searches."""

from papertwine import EDIT_RULE, MatchRule, match_rows
from papertwine.metrics import ApproximateEditSimilarity, get_metric
from papertwine.metrics.base import InMemoryJoinSpec
from papertwine.operators import text_join, tiles
from papertwine.operators.tiles import BucketLoad, SideLoad, plan_tiling
from tests import made_up
from tests.support import assert_same_rows, papers


def force_large_input_path(monkeypatch):
    monkeypatch.setattr(text_join, "MAX_UNTILED_PAIRS", 0)
    monkeypatch.setattr(text_join, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(text_join, "LOAD_SAMPLING", 2)
    monkeypatch.setattr(tiles, "SHUFFLED_SIGNATURE_BYTES", 10**6)


def catalogs(spark):
    return [papers(spark, rows) for rows in made_up.catalogs()]


def get_shuffle_exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "- Exchange " in line]


def assert_only_texts_are_shuffled(df):
    assert get_shuffle_exchanges(df)
    assert all(
        "shufflepartitionidpassthrough" in line.lower()
        for line in get_shuffle_exchanges(df)
    )


def run_text_search(spark, metric, threshold):
    text_dfs = map(EDIT_RULE.texts, catalogs(spark))
    return text_join.search_texts(
        *text_dfs, EDIT_RULE.keys, get_metric(metric), threshold
    )


def test_bands_are_joined_within_tiles_without_extra_shuffle(spark, monkeypatch):
    rule = MatchRule(ApproximateEditSimilarity(), 0.7)
    expected_df = match_rows(*catalogs(spark), rule)
    force_large_input_path(monkeypatch)
    assert_only_texts_are_shuffled(run_text_search(spark, rule.metric, 0.7))
    assert_same_rows(
        match_rows(*catalogs(spark), rule).select(expected_df.columns), expected_df
    )


def test_large_blocks_are_split_and_small_blocks_share_a_tile(spark):
    small_side = SideLoad(10, 100, 1000)
    large_sides = SideLoad(10**6, 10**9, 7 * tiles.BUILD_SIDE_BYTES), SideLoad(
        10**6, 10**9, 3 * tiles.STREAM_SIDE_BYTES
    )
    loads = [
        BucketLoad(0, *large_sides, 0),
        *(BucketLoad(n, small_side, small_side, 0) for n in (1, 2)),
    ]
    tiling = plan_tiling(spark, loads, InMemoryJoinSpec(signature_bytes=0))
    assert_same_rows(tiling.grids, [(0, 0, 7, 3), (1, 21, 1, 1), (2, 21, 1, 1)])


def test_tiling_is_skipped_when_text_replication_costs_more_than_signature_shuffle(
    spark,
):
    huge_side = SideLoad(10**8, 10**9, 1000 * tiles.BUILD_SIDE_BYTES)
    assert (
        plan_tiling(
            spark, [BucketLoad(0, huge_side, huge_side, 10**9)], InMemoryJoinSpec()
        )
        is None
    )
