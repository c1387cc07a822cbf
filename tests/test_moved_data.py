"""Tests that jobs avoid unnecessary searches, shuffles and writes. All papers are synthetic."""

import random
import string
from datetime import timedelta
from unittest.mock import Mock

import pytest

from papertwine import MatchRule, match_ids
from papertwine.metrics.base import InMemoryJoinSpec
from papertwine.operators import (
    arrivals,
    assignment,
    authors,
    entities,
    propagation,
    text_join,
    verdicts,
)
from papertwine.operators.coverage import duplicates_within
from papertwine.operators.matching import max_similarity_per_pair
from papertwine.operators.sides import union_sides
from papertwine.operators.tiles import BucketLoad, SideLoad, plan_tiling
from papertwine.queries.matching import TrigramDice
from papertwine.runtime import create_local_df
from papertwine.schema import FEED_SCHEMA, LABELS_SCHEMA
from papertwine.streaming.matching import FeedMatchingJob
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers
from tests.test_large_plans import checkpoints
from tests.test_tiles import (
    catalogs,
    run_text_search,
    get_shuffle_exchanges,
    force_large_input_path,
)


def make_unrelated_papers(count, letters=40):
    rng = random.Random(0)
    titles = (
        "".join(rng.choices(string.ascii_letters, k=letters)) for _ in range(count)
    )
    return [Paper(f"u{n}", title, "") for n, title in enumerate(titles)]


def test_large_feature_sets_are_not_checkpointed_or_shuffled(spark, monkeypatch):
    rule = MatchRule(TrigramDice())
    expected = match_ids(*catalogs(spark), rule)
    force_large_input_path(monkeypatch)
    monkeypatch.setattr(text_join, "LOAD_SAMPLING", 1)
    checkpointed_dfs, (left, right) = checkpoints(monkeypatch), catalogs(spark)
    left = left.union(papers(spark, make_unrelated_papers(1000)))
    links_df = text_join.search_texts(
        *map(rule.texts, (left, right)), rule.keys, rule.metric, 0.9
    )
    plan = links_df._jdf.queryExecution().optimizedPlan().toString()
    assert "features" not in plan[plan.index("Join") :]
    assert_same_rows(match_ids(left, right, rule), expected)
    assert not any({"features", "codes"} & set(df.columns) for df in checkpointed_dfs)


def test_large_unrelated_sets_are_not_candidate_pairs(spark):
    metric = TrigramDice()
    texts_df = MatchRule(metric).texts(
        papers(spark, make_unrelated_papers(200, letters=225))
    )
    signatures = metric.signatures(0.9)
    profiles = text_join.profile_texts(texts_df, texts_df, [], signatures, metric)
    assert text_join.find_candidates(*profiles, [], signatures).count() == 200


def test_filtered_out_collisions_do_not_increase_tile_count(spark):
    side_load = SideLoad(10**4, 10**5, 10**3)
    tiling = plan_tiling(
        spark,
        [BucketLoad(0, side_load, side_load, 10**10, passing=0.0)],
        InMemoryJoinSpec(),
    )
    assert (
        tiling.count
        == plan_tiling(
            spark, [BucketLoad(0, side_load, side_load, 0)], InMemoryJoinSpec()
        ).count
    )


def test_texts_are_shuffled_to_tiles_once(spark, monkeypatch):
    force_large_input_path(monkeypatch)
    links_df = run_text_search(spark, "levenshtein", 0.9)
    links_df.collect()
    plan = (
        links_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("- Exchange ") == 2


def test_match_ids_does_not_shuffle_on_text_columns(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    exchanges = get_shuffle_exchanges(match_ids(*catalogs(spark)))
    assert exchanges
    assert not any("text" in line or "title" in line for line in exchanges)


def test_bulk_delivery_is_matched_without_index_lookups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "BULK_ARRIVALS", 1, raising=False)
    index, (left, right) = arrivals.PaperIndex(spark, str(tmp_path)), catalogs(spark)
    index.replace(union_sides(left, right))
    index.near = Mock(wraps=index.near)
    matches_df = arrivals.add_side_columns(
        index.match(union_sides(left.limit(0), right)), "id"
    )
    assert_same_rows(max_similarity_per_pair(matches_df), match_ids(left, right))
    assert not index.near.called
    index.match(union_sides(left.limit(0), right.limit(2)))
    assert index.near.called


def test_index_stores_signatures_only_in_hash_column(spark, tmp_path):
    index = arrivals.PaperIndex(spark, str(tmp_path))
    index.replace(union_sides(*catalogs(spark)))
    raw_df = spark.read.parquet(*index.signatures.folders())
    assert "signature" not in raw_df.columns
    assert_same_rows(
        index.signatures.read().select("signature"), raw_df.select("_hash")
    )


def test_links_between_identical_author_lists_add_no_edges(spark, monkeypatch):
    monkeypatch.setattr(
        authors, "connected_components", Mock(wraps=authors.connected_components)
    )
    records = [
        paper._replace(authors=f"Al A{n}, Bo B{n}")
        for n, paper in enumerate(make_unrelated_papers(20))
    ]
    persons_df = authors.resolve_authors(papers(spark, records), papers(spark, records))
    assert_same_rows(persons_df, brute_force.resolve_persons(records, records))
    assert authors.connected_components.call_args.args[0].count() == 0


def test_author_resolution_with_frequent_coauthors_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(authors, "LOAD_SAMPLING", 2)
    monkeypatch.setattr(authors, "FREQUENT_SAMPLES", 5)
    records = [
        paper._replace(authors=f"Al Li, Bo Lu, Cy C{n // 2}, Di D{n}")
        for n, paper in enumerate(make_unrelated_papers(40))
    ]
    persons_df = authors.resolve_authors(papers(spark, records), papers(spark, []))
    assert_same_rows(persons_df, brute_force.resolve_persons(records, []))


def get_corrected_entities(spark, left, right, labels):
    input_dfs = papers(spark, left), papers(spark, right)
    labels = create_local_df(
        spark, [(n, *label) for n, label in enumerate(labels)], LABELS_SCHEMA
    )
    return verdicts.assign_corrected_entities(
        *input_dfs, verdicts.tally_verdicts(*input_dfs, labels)
    )


def test_applying_verdicts_runs_one_similarity_search(spark, monkeypatch):
    checkpointed_dfs = checkpoints(monkeypatch)
    records = make_unrelated_papers(2)
    entities_df = get_corrected_entities(spark, records, records, [("u0", "u0", False)])
    assert_same_rows(
        entities_df.select("paper_id", "entity_size"), [("u0", 1), ("u1", 2)] * 2
    )
    assert sum("sketch" in df.columns for df in checkpointed_dfs) == 1


def test_deliveries_that_expire_within_their_batch_are_not_indexed(spark, tmp_path):
    def make_delivery(delivery_id, side, title, offset_hours):
        received_at = made_up.START_TIME + timedelta(hours=offset_hours)
        return made_up.Delivery(
            delivery_id, side, *Paper("p", title), received_at, received_at
        )

    batch = [
        make_delivery(1, "left", "First paper", 0),
        make_delivery(2, "right", "First paper", 1),
    ]
    batch += [make_delivery(3, "left", "Later still", 900)]
    job = FeedMatchingJob(spark, str(tmp_path))
    job.write(create_local_df(spark, batch, FEED_SCHEMA), "batch0")
    assert_same_rows(job.result(), [(1, 2, "p", "p", 1.0)])
    assert job._index.signatures.read().select("text_id").distinct().count() == 1


def test_merge_uses_voting_only_for_entities_with_more_than_two_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(entities, "_elect_values", Mock(wraps=entities._elect_values))
    left = [Paper("1", "b", "", None, 2001), Paper("2", "a", None, "", None)]
    right = [Paper("1", "a", "Li", "", 2002), *[Paper("2", "b", "", None, 2003)] * 2]
    papers_df = union_sides(papers(spark, left), papers(spark, right))
    mapping_df = papers_df.selectExpr(
        "side", "paper_id", "paper_id AS entity_id"
    ).distinct()
    expected = [("1", "a", "Li", None, 2001, 1, 1), ("2", "b", None, None, 2003, 1, 1)]
    assert_same_rows(entities.merge_catalogs(papers_df, mapping_df), expected)
    assert entities._elect_values.call_args.args[0].count() == 3


@pytest.mark.parametrize("prolific_texts", [propagation.PROLIFIC_TEXTS, 3])
def test_pairs_sharing_an_author_are_not_shuffled(spark, monkeypatch, prolific_texts):
    force_large_input_path(monkeypatch)
    monkeypatch.setattr(propagation, "PROLIFIC_TEXTS", prolific_texts)
    monkeypatch.setattr(text_join, "join_signatures", Mock(side_effect=AssertionError))
    expected = brute_force.propagated_links(*made_up.catalogs())
    assert_same_rows(propagation.propagate_by_authors(*catalogs(spark)), expected)


def test_entity_audit_does_not_checkpoint_unlinked_papers(spark, monkeypatch):
    checkpointed_dfs = checkpoints(monkeypatch)
    records = make_unrelated_papers(50)
    duplicates = [records[0]._replace(paper_id=paper_id) for paper_id in "ab"]
    audit_df = entities.audit_entities(
        papers(spark, records), papers(spark, duplicates)
    )
    assert_same_rows(audit_df, [("left:u0", 1, 2, 2, 1.0, 1.0)])
    assert max(df.count() for df in checkpointed_dfs if "paper_id" in df.columns) == 3


def test_self_matches_of_unique_texts_are_not_checkpointed(spark, monkeypatch):
    checkpointed_dfs = checkpoints(monkeypatch)
    records = make_unrelated_papers(50)
    records += [
        records[0]._replace(paper_id="a"),
        Paper("b", records[1].title + ".", ""),
    ]
    duplicates_df = duplicates_within(
        union_sides(papers(spark, records), papers(spark, []))
    )
    assert_same_rows(
        duplicates_df, [("left", "a", "u0", 1.0), ("left", "b", "u1", 1 - 1 / 42)]
    )
    assert max(df.count() for df in checkpointed_dfs if "similarity" in df.columns) == 2
