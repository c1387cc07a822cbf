"""Tests that large-catalog plans return the same rows while avoiding large intermediate writes."""

import random
import string
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import xxhash64
from pyspark.sql.classic.dataframe import DataFrame

from papertwine import EDIT_RULE, NgramBlocking, match_ids, runtime
from papertwine.learning import blocking_rules
from papertwine.metrics import TfidfCosine
from papertwine.operators import arrivals, assignment, text_join
from papertwine.operators.authors import resolve_authors
from papertwine.operators.matching import max_similarity_per_pair
from papertwine.operators.propagation import propagate_by_authors
from papertwine.operators.sides import union_sides
from papertwine.plans import gram_index
from papertwine.queries import (
    entities,
    entities_sql,
    matching,
    matching_sql,
)
from papertwine.sources import clustered
from papertwine.sources.clustered import ClusteredTable, apply_bloom_filter
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_matches_sql, assert_same_rows, papers
from tests.test_matching import (
    assert_join_is_exact,
    make_edited_texts,
    make_overlapping_sets,
)
from tests.test_tiles import (
    assert_only_texts_are_shuffled,
    catalogs,
    run_text_search,
    get_shuffle_exchanges,
    force_large_input_path,
)


def checkpoints(monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.mark.parametrize("in_tiles", [False, True])
def test_python_function_links_large_catalogs(spark, data_dirs, monkeypatch, in_tiles):
    expected = matching.link_with_plain_function(spark, data_dirs["tiny"])
    force_large_input_path(monkeypatch)
    if not in_tiles:
        monkeypatch.setattr(text_join, "plan_tiling", lambda *_: None)
    assert_same_rows(
        matching.link_with_plain_function(spark, data_dirs["tiny"]), expected
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_tiled_levenshtein_join_is_exact(spark, monkeypatch, threshold):
    force_large_input_path(monkeypatch)
    assert_only_texts_are_shuffled(run_text_search(spark, "levenshtein", threshold))
    blocks = list(make_edited_texts(random.Random(1), threshold))
    assert_join_is_exact(spark, "levenshtein", threshold, blocks)


def make_papers_with_shared_prefix(spark, suffix_length):
    rng = random.Random(0)
    suffixes = (
        "".join(rng.choices(string.ascii_letters, k=suffix_length)) for _ in range(40)
    )
    titles = (f"Proceedings of the workshop on {suffix}" for suffix in suffixes)
    return papers(spark, [Paper(f"{n:02d}", title) for n, title in enumerate(titles)])


def test_large_table_is_range_partitioned_by_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    table = ClusteredTable(
        spark, str(tmp_path), schema="id BIGINT", hashed=xxhash64("id")
    )
    table.replace(spark.range(10_000))
    assert len(table.read().inputFiles()) == 10


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).withColumn("key", xxhash64("id"))
    filtered_rows = apply_bloom_filter(
        df, "key", df.filter("id < 1000").select("key")
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(1000))
    assert len(filtered_rows) < 1100


def test_large_batch_is_matched_without_checkpointing_probes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(clustered, "MAX_BROADCAST_HASHES", 16)
    checkpointed_dfs, (left, right) = checkpoints(monkeypatch), catalogs(spark)
    index = arrivals.PaperIndex(spark, str(tmp_path))
    index.replace(union_sides(left, right))
    matches = arrivals.add_side_columns(
        index.match(union_sides(left.limit(0), right)), "id"
    )
    assert_same_rows(max_similarity_per_pair(matches), match_ids(left, right))
    assert max(df.count() for df in checkpointed_dfs) < index.signatures.read().count()


def test_index_blocks_are_written_without_checkpointing(spark, tmp_path, monkeypatch):
    checkpointed_dfs = checkpoints(monkeypatch)
    assert gram_index.build_index(*catalogs(spark), str(tmp_path)).figures["blocks"] > 0
    assert not any("gram" in df.columns for df in checkpointed_dfs)


@pytest.mark.parametrize(
    ("metric", "threshold"), [("char_jaccard", 0.75), ("token_jaccard", 0.9)]
)
def test_tiled_jaccard_join_is_exact(spark, monkeypatch, metric, threshold):
    force_large_input_path(monkeypatch)
    assert_only_texts_are_shuffled(run_text_search(spark, metric, threshold))
    blocks = list(make_overlapping_sets(random.Random(2), threshold))
    assert_join_is_exact(spark, metric, threshold, blocks)


@pytest.fixture
def only_tiles(monkeypatch):
    """Force the tiled join and fail the test if a search shuffles its signatures."""
    force_large_input_path(monkeypatch)
    monkeypatch.setattr(text_join, "join_signatures", Mock(side_effect=AssertionError))


def test_custom_metric_with_tiled_join(spark, data_dirs, only_tiles):
    statement = matching_sql.TRIGRAM_DICE_MATCHES
    assert_matches_sql(spark, matching.match_custom_metric, statement, data_dirs["odd"])


def test_author_resolution_with_tiled_join(spark, only_tiles):
    assert_same_rows(
        resolve_authors(*catalogs(spark)),
        brute_force.resolve_persons(*made_up.catalogs()),
    )


def test_ngrams_are_aggregated_and_written_without_checkpointing(
    spark, tmp_path, monkeypatch
):
    checkpointed_dfs = checkpoints(monkeypatch)
    author_rows = [
        ("1", "abc"),
        ("1", "abc"),
        ("2", "aaa"),
        ("3", "ab"),
        ("3", "abd"),
        ("4", None),
    ]
    left = papers(
        spark, [Paper(paper_id, "", authors) for paper_id, authors in author_rows]
    )
    index = gram_index.store_grams(
        left, left.limit(0), str(tmp_path), NgramBlocking(length=2)
    )
    expected = [
        ("ab", "1", 2),
        ("bc", "1", 2),
        ("aa", "2", 2),
        ("ab", "3", 2),
        ("bd", "3", 1),
    ]
    assert_same_rows(index.rows.drop("side"), expected)
    assert not any("gram" in df.columns for df in checkpointed_dfs)


def test_term_join_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    cosine = TfidfCosine().fit(EDIT_RULE.texts(catalogs(spark)[0]))
    pairs = run_text_search(spark, cosine, 0.5)
    term_exchanges = [
        line for line in get_shuffle_exchanges(pairs) if "signature" in line
    ]
    assert term_exchanges
    assert all(
        f", {runtime.get_parallelism(spark)})" not in line for line in term_exchanges
    )


def test_labels_override_tiled_join_matches(spark, data_dirs, only_tiles):
    statement = entities_sql.CORRECTED_ENTITIES
    assert_matches_sql(
        spark, entities.apply_verdicts_to_entities, statement, data_dirs["odd"]
    )


def test_catalog_merge_with_tiled_join(spark, data_dirs, only_tiles):
    statement = entities_sql.MERGED_CATALOG
    assert_matches_sql(spark, entities.merged_catalog, statement, data_dirs["odd"])


def test_match_propagation_with_tiled_join(spark, monkeypatch):
    force_large_input_path(monkeypatch)
    monkeypatch.setattr(
        text_join, "_join_in_spark", Mock(wraps=text_join._join_in_spark)
    )
    expected = brute_force.propagated_links(*made_up.catalogs())
    assert_same_rows(propagate_by_authors(*catalogs(spark)), expected)
    assert text_join._join_in_spark.called


def test_entity_audit_with_tiled_join(spark, data_dirs, only_tiles):
    statement = entities_sql.ENTITY_AUDIT
    assert_matches_sql(spark, entities.cluster_audit, statement, data_dirs["odd"])


def test_duplicate_detection_with_tiled_join(spark, data_dirs, only_tiles):
    statement = matching_sql.DUPLICATES_WITHIN_SOURCE
    assert_matches_sql(
        spark, matching.duplicates_within_source, statement, data_dirs["odd"]
    )


def test_block_count_partitions_scale_with_input_size(spark, monkeypatch):
    df = union_sides(*catalogs(spark))
    rules = blocking_rules.CANDIDATE_RULES
    expected = blocking_rules._count_comparisons(df, rules)
    monkeypatch.setattr(runtime, "TASK_ROWS", 3 * df.count())
    monkeypatch.setattr(blocking_rules, "in_lots", Mock(wraps=runtime.in_lots))
    assert blocking_rules._count_comparisons(df, rules) == expected
    assert blocking_rules.in_lots.call_args.args[1] > runtime.get_parallelism(spark)
