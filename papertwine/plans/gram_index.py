"""A persistent n-gram blocking index that is built once and queried by later runs."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    map_entries,
    map_from_entries,
    xxhash64,
)

from papertwine.functions.numbers import meets_threshold, total
from papertwine.functions.similarity import cosine
from papertwine.functions.text import digest, ngram_set
from papertwine.operators.matching import EDIT_RULE
from papertwine.operators.ngram_blocking import (
    AUTHOR_NGRAMS,
    NgramBlocking,
    build_block_index,
)
from papertwine.operators.sides import is_left, other_side, prefix_columns, union_sides
from papertwine.operators.skew import count_rows_per_key, plan_tiles, tiled_join
from papertwine.operators.text_join import expand_to_row_pairs
from papertwine.operators.tfidf import TfidfModel
from papertwine.plans.result import JobResult, finish_job
from papertwine.runtime import materialize, create_local_df, spread, run_concurrently
from papertwine.schema import PAPER_KEY, SIDES
from papertwine.sources.clustered import ClusteredTable
from papertwine.sources.store import Table

_BLOCK_KEY = ["catalog", "pub_year", "gram"]


def gram_table(spark: SparkSession, path: str) -> ClusteredTable:
    """Open the table written by :func:`store_grams`. Its ``fetch`` looks up papers by ``gram``."""
    schema = "gram STRING, side STRING, paper_id STRING, occurrences BIGINT"
    return ClusteredTable(spark, path, schema=schema, hashed=xxhash64("gram"))


def store_grams(
    left: DataFrame,
    right: DataFrame,
    output: str,
    blocking: NgramBlocking = AUTHOR_NGRAMS,
) -> JobResult:
    """Write the n-gram counts of every paper in both sources, regardless of year."""
    table = gram_table(left.sparkSession, output)
    papers = union_sides(left, right)
    table.fill(
        build_block_index(papers, PAPER_KEY, blocking),
        _max_gram_count(papers, blocking),
    )
    return finish_job(
        "store_grams", table.read(), entries=table.read().count(), output=output
    )


class _IndexStore(NamedTuple):
    """The tables of a linking index. ``value`` is a digest of catalog, year and blocking column."""

    model: Table
    blocks: ClusteredTable
    papers: ClusteredTable
    manifest: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> _IndexStore:
        blocks_schema = (
            "catalog STRING, pub_year INT, gram STRING, value BINARY, copies BIGINT"
        )
        papers_schema = "value BINARY, paper_id STRING, vector ARRAY<STRUCT<key: STRING, value: DOUBLE>>"
        return cls(
            Table(spark, f"{folder}/model"),
            ClusteredTable(
                spark,
                f"{folder}/blocks",
                schema=blocks_schema,
                hashed=xxhash64(*_BLOCK_KEY),
            ),
            ClusteredTable(
                spark,
                f"{folder}/papers",
                schema=papers_schema,
                hashed=xxhash64("value"),
            ),
            Table(spark, f"{folder}/manifest"),
        )


def build_index(
    left: DataFrame,
    right: DataFrame,
    folder: str,
    blocking: NgramBlocking = AUTHOR_NGRAMS,
) -> JobResult:
    """Write the catalogs' n-gram blocks by year, their TF-IDF model and each paper's vector."""
    if blocking.max_block_size is not None:
        raise ValueError("a stored index keeps all blocks, however large")
    store = _IndexStore.at(left.sparkSession, folder)
    build_id = uuid.uuid4().hex
    papers = union_sides(left, right).withColumnRenamed("side", "catalog")

    def store_vectors() -> None:
        store.model.replace(
            TfidfModel.fit(papers.select(EDIT_RULE.text())).vocabulary, build_id
        )
        store.papers.replace(
            _build_vectors(papers, ["paper_id"], blocking, store.model), build_id
        )

    def store_blocks() -> None:
        store.blocks.fill(
            _build_blocks(papers, blocking), _max_gram_count(papers, blocking), build_id
        )

    run_concurrently(store_vectors, store_blocks)
    block_count = store.blocks.read().select("gram").distinct().count()
    manifest = [(blocking.column, blocking.length, block_count)]
    schema = "gram_column STRING, gram_length INT, blocks BIGINT"
    store.manifest.replace(
        create_local_df(left.sparkSession, manifest, schema), build_id
    )
    return finish_job(
        "build_index", store.blocks.read(), blocks=block_count, output=folder
    )


def score_deliveries(
    deliveries: DataFrame,
    folder: str,
    blocking: NgramBlocking = AUTHOR_NGRAMS,
    threshold: float = 0.9,
) -> JobResult:
    """Score each delivery against the other side's papers with the same year and a shared n-gram.

    Returns ``delivery_id, side, paper_id, candidate_id, similarity, is_link``. Reads only the
    blocks and papers relevant to the deliveries from the index in ``folder``. Raises if the index
    is missing, partially written or built with a different blocking configuration.
    """
    store = _IndexStore.at(deliveries.sparkSession, folder)
    block_count = _validate_block_count(store, folder, blocking)
    queries = deliveries.withColumn("catalog", other_side())
    probes = materialize(_build_blocks(queries, blocking))
    postings = materialize(store.blocks.fetch(probes))
    side_counts = count_if(is_left()), count_if(~is_left())
    grids = plan_tiles(
        count_rows_per_key(union_sides(probes, postings), _BLOCK_KEY, *side_counts)
    )
    sides = prefix_columns(probes, "left", _BLOCK_KEY), prefix_columns(
        postings, "right", _BLOCK_KEY
    )
    joined = tiled_join(
        *sides, _BLOCK_KEY, grids, rows_repeat=False, rows=postings.count()
    )
    candidate_pairs = materialize(joined.drop(*_BLOCK_KEY).distinct())

    query_vectors = _build_vectors(
        queries, ["delivery_id", "side", "paper_id"], blocking, store.model
    )
    indexed_vectors = store.papers.fetch(candidate_pairs, xxhash64("right_value"))
    scored = materialize(
        expand_to_row_pairs(
            candidate_pairs, query_vectors, indexed_vectors, on=[], by=["value"]
        )
        .groupBy("left_delivery_id", "left_side", "left_id", "right_id")
        .agg(F.max(cosine(*(map_from_entries(f"{side}_vector") for side in SIDES))))
        .toDF("delivery_id", "side", "paper_id", "candidate_id", "similarity")
        .withColumn("is_link", meets_threshold(col("similarity"), threshold))
    )
    candidate_count, link_count = scored.agg(count("*"), count_if("is_link")).first()
    return finish_job(
        "look_up",
        scored,
        blocks=block_count,
        candidates=candidate_count,
        links=link_count,
    )


def _validate_block_count(
    store: _IndexStore, folder: str, blocking: NgramBlocking
) -> int:
    build_ids = {table.last_label() for table in store}
    if build_ids == {None}:
        raise FileNotFoundError(f"no index in {folder}")
    if len(build_ids) > 1:
        raise ValueError(f"the index in {folder} is half-written; build it again")
    column, length, block_count = store.manifest.read().first()
    if NgramBlocking(column, length) != blocking:
        raise ValueError(
            f"the index in {folder} holds all grams of length {length} in {column}"
        )
    return block_count


def _max_gram_count(papers: DataFrame, blocking: NgramBlocking) -> int:
    return papers.agg(total(F.length(blocking.column))).first()[0]


def _with_value_digest(papers: DataFrame, blocking: NgramBlocking) -> DataFrame:
    indexable = papers.dropna(subset="pub_year").filter(
        F.length(blocking.column) >= blocking.length
    )
    return indexable.withColumn("value", digest("catalog", "pub_year", blocking.column))


def _build_blocks(papers: DataFrame, blocking: NgramBlocking) -> DataFrame:
    grouped = _with_value_digest(papers, blocking).groupBy(
        "catalog", "pub_year", blocking.column, "value"
    )
    return (
        spread(grouped.agg(count("*").alias("copies")), "value")
        .withColumn("gram", explode(ngram_set(blocking.column, blocking.length)))
        .select(*_BLOCK_KEY, "value", "copies")
    )


def _build_vectors(
    papers: DataFrame,
    id_columns: list[str],
    blocking: NgramBlocking,
    model_table: Table,
) -> DataFrame:
    texts = (
        _with_value_digest(papers, blocking)
        .select("value", *id_columns, EDIT_RULE.text())
        .distinct()
    )
    vectors = TfidfModel.load(model_table).with_vectors(
        spread(texts, *texts.columns), "vector"
    )
    # Rows are assigned to tiles by hash, and Spark cannot hash map columns.
    return vectors.select("value", *id_columns, map_entries("vector").alias("vector"))
