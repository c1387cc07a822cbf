"""Tests for table overwrites, upserts, retries and interrupted writes."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from papertwine.runtime import create_local_df
from papertwine.sources import clustered, store
from papertwine.sources.clustered import PAGE_ROWS, ClusteredTable
from papertwine.sources.store import Table
from tests.support import assert_same_rows, get_file_mtimes, stop_before_writing

SCHEMA = "k STRING, v INT"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def make_key_value_df(spark, count):
    return spark.range(count).selectExpr("string(id) AS k", "int(id) AS v")


def count_scanned_rows(collected_df):
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""
    leaves = collected_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )


def test_missing_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path / "new"), schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "new")).read()


def test_replace_supersedes_old_snapshot_without_deleting_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    old_snapshot_df = table.read()
    old_mtimes = get_file_mtimes(tmp_path)
    table.replace(rows(("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(old_snapshot_df, [("a", 1)])
    assert old_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_incomplete_commit_is_ignored(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    (tmp_path / "00000002-full-second").mkdir()
    (tmp_path / "00000002-full-second" / "part-0.parquet").write_text("cut off")
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)), label="second")
    assert_same_rows(table.read(), [("b", 2)])


def test_retried_append_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), schema=SCHEMA)
    for label in ("first", "first", "second", "second"):
        table.append(rows((label, 1)), label)
    assert_same_rows(table.read(), [("first", 1), ("second", 1)])


def test_appends_are_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    table = Table(spark, str(tmp_path), schema=SCHEMA)
    for label in "abccd":
        table.append(rows((label, 1)), label)
    assert_same_rows(table.read(), [(label, 1) for label in "abcd"])
    assert len(table.folders()) == 2
    assert table.has_label("a") and not table.has_label("e")


def test_fetch_scans_few_pages_without_shuffling(spark, tmp_path, rows, configure):
    configure("spark.sql.adaptive.enabled", False)
    table = ClusteredTable(spark, str(tmp_path), ["k"], SCHEMA, hashed=xxhash64("k"))
    table.replace(spark.range(10**6).selectExpr("string(id) AS k", "int(id) AS v"))
    table.upsert(rows(("7", -7)), deleted=rows(("8", 0)))
    fetched_df = table.fetch(rows(("7", 0), ("8", 0), ("9", 0)))
    assert sorted(fetched_df.collect()) == [("7", -7), ("9", 9)]
    assert count_scanned_rows(fetched_df) < 5 * PAGE_ROWS
    plan = fetched_df._jdf.queryExecution().executedPlan()
    assert "Exchange hashpartitioning" not in plan.toString()
    assert table.fetch(rows()).collect() == []


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_upserts_replace_and_delete_by_key_across_compactions(
    spark, tmp_path, rows, monkeypatch, schema
):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    table = Table(spark, str(tmp_path), ["k"], schema)
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1)))
    table.upsert(rows(("a", 3), ("d", 1)), deleted=rows(("b", 0)))
    table.upsert(rows(("b", 4)), deleted=rows(("d", 0)), label="second")
    assert_same_rows(table.read(), [("a", 3), ("b", 4), ("c", 1), ("c", 1)])
    table.upsert(rows(("b", 99)), label="second")
    table.upsert(rows(("a", None)))
    assert_same_rows(table.read(), [("a", None), ("b", 4), ("c", 1), ("c", 1)])
    assert len(table.folders()) == 2


@pytest.mark.parametrize("stored", [300_000, 3_000_000])
def test_fetch_scans_at_most_one_page_per_key_at_any_table_size(
    spark, tmp_path, configure, monkeypatch, stored
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(clustered, "BYTES_PER_LISTED_HASH", 1)
    table = ClusteredTable(spark, str(tmp_path), ["k"], SCHEMA, hashed=xxhash64("k"))
    table.replace(make_key_value_df(spark, stored))
    fetched_df = table.fetch(make_key_value_df(spark, 1000))
    assert sorted(row.v for row in fetched_df.collect()) == list(range(1000))
    assert count_scanned_rows(fetched_df) <= 1000 * PAGE_ROWS


@pytest.mark.parametrize("mostly_absent", [False, True])
def test_large_hash_filters_compile_without_codegen_fallback(
    spark, tmp_path, configure, monkeypatch, mostly_absent
):
    configure("spark.sql.codegen.fallback", False)
    monkeypatch.setattr(clustered, "BYTES_PER_LISTED_HASH", 1)
    table = ClusteredTable(spark, str(tmp_path), schema=SCHEMA, hashed=xxhash64("k"))
    table.replace(make_key_value_df(spark, 100_000).filter("v % 10 = 0"))
    fetched_df = table.fetch(
        make_key_value_df(spark, 20_000), mostly_absent=mostly_absent
    )
    assert sorted(row.v for row in fetched_df.collect()) == list(range(0, 20_000, 10))
    assert "Join" not in fetched_df._jdf.queryExecution().optimizedPlan().toString()


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, rows, configure):
    configure("spark.sql.adaptive.enabled", False)
    table = ClusteredTable(spark, str(tmp_path), schema=SCHEMA, hashed=xxhash64("k"))
    table.replace(make_key_value_df(spark, 9000).withColumn("k", lit("hot")))
    rows_per_file_df = (
        spark.read.parquet(*table.folders()).groupBy(col("_metadata.file_name")).count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 4500
    assert table.fetch(rows(("hot", 0))).count() == 9000


@pytest.mark.parametrize("bytes_per_hash", [1, 10**9], ids=["listed", "joined"])
def test_primary_and_secondary_lookups_reflect_upserts_and_compaction(
    spark, tmp_path, rows, monkeypatch, bytes_per_hash
):
    monkeypatch.setattr(clustered, "BYTES_PER_LISTED_HASH", bytes_per_hash)
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    monkeypatch.setattr(store, "REWRITE_SHARE", 100)
    hashes = {"hashed": xxhash64("k"), "also_hashed": xxhash64("v")}
    table = ClusteredTable(spark, str(tmp_path), ["k"], SCHEMA, **hashes)
    table.replace(rows(("a", 1), ("b", 1), ("c", 1), ("d", None)))
    table.upsert(rows(("a", 2)), deleted=rows(("b", 0)))
    table.upsert(rows(("a", 3), ("e", 1)))
    table.upsert(rows(("f", 3)))
    assert_same_rows(
        table.read(), [("a", 3), ("c", 1), ("d", None), ("e", 1), ("f", 3)]
    )
    assert_same_rows(table.fetch(rows(("a", 0), ("b", 0), ("b", 0))), [("a", 3)])
    by_value_df = table.fetch_by_other(rows(("", 1), ("", 2), ("", None)))
    assert_same_rows(by_value_df, [("c", 1), ("d", None), ("e", 1)])


@pytest.mark.parametrize("key", [(), ("k",)], ids=["appends", "upserts"])
def test_small_changes_are_compacted_without_full_rewrite(
    spark, tmp_path, rows, monkeypatch, key
):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    table = Table(spark, str(tmp_path), key, SCHEMA)
    write = table.upsert if key else table.append
    table.replace(make_key_value_df(spark, 50_000))
    (snapshot_dir,) = table.folders()
    for label in "abc":
        write(rows((label, -1)), label=label)
    with stop_before_writing(table):
        write(rows(("d", -1)), label="d")
    for label in "cd":
        write(rows((label, -1)), label=label)
    assert table.folders()[0] == snapshot_dir and len(table.folders()) == 3
    assert_same_rows(table.read().filter("v < 0"), [(label, -1) for label in "abcd"])

    write(make_key_value_df(spark, 60_000).filter("v >= 50000"))
    write(rows(("e", -1)))
    assert table.folders()[0] != snapshot_dir
    assert table.read().count() == 60_005
