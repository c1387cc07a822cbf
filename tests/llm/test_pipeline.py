"""Test the five pipeline stages on injected defects, edge-case rows and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from papertwine.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from papertwine.runtime import materialize, create_local_df
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def make_toxic_text(seed):
    """Generate text containing a synthetic toxic word."""
    return f"{generate_text(seed, 40)} glorbax {generate_text(-seed, 40)} glorbax"


def write_tables(spark, data_dir, doc_rows, labels=(), benchmark=()):
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, rows in {"labels": labels, "benchmark": benchmark}.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    clean = {n: generate_text(f"clean{n}", 100) for n in range(40)}
    toxic = {n: make_toxic_text(n) for n in range(40, 52)}
    injected = {
        60: clean[1],
        61: replace_random_words(clean[2], 0, 1),
        62: f"{generate_text(62, 50)}\n{PASSAGE}",
        63: f"{PASSAGE} {generate_text(63, 50)}",
        64: f"{generate_text(64, 200)} {ITEM} {generate_text(65, 50)}",
    }
    texts = clean | toxic | injected
    rows = [(n, text, "en", f"s{n % 2}") for n, text in texts.items()]
    labels = [(n, 1, int(n in toxic)) for n in range(50)]
    write_tables(
        spark, tmp_path, rows, labels, [(1, ITEM), (2, generate_text("unseen", 30))]
    )

    mix = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    expected_changes = [
        dict.fromkeys(toxic),
        {60: None, 61: None},
        {63: f" {generate_text(63, 50)}"},
        {64: None},
    ]
    for (name, _), stage_changes in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        texts = {n: text for n, text in (texts | stage_changes).items() if text}
        assert stage_df.columns == DOCUMENT_COLUMNS
        assert dict(stage_df.select("doc_id", "text").collect()) == texts
    assert {row.doc_id for row in mix.collect()} == set(texts)
    sampled_words = dict(mix.groupBy("source").agg(F.sum("taken")).collect())
    assert sampled_words["s0"] / sampled_words["s1"] == pytest.approx(5 / 2, rel=0.01)

    corpus_pipeline.write_shards(spark, f"{tmp_path}/out")
    written_words = Counter()
    for chunk in spark.read.parquet(f"{tmp_path}/out/shards").collect():
        assert chunk.text in texts[chunk.doc_id]
        written_words[chunk.doc_id] += len(chunk.text.split())
    assert written_words == Counter({row.doc_id: row.taken for row in mix.collect()})


def test_edge_case_rows_with_extra_columns_at_every_stage(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        make_edge_case_rows(),
        [(1, None, None), (None, 1, 1)],
        [(None, None)],
    )
    docs = documents(spark, make_edge_case_rows())
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
    assert sorted(row.doc_id for row in docs.collect()) == [
        -10,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        9,
    ]


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
