"""Build a training data mix from raw documents using five stages of ``papertwine.llm``.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. All stages but the last return the five document columns and ignore any
others. Null and empty texts pass every filter and add no words to the mix, duplicate rows count as
near duplicates, and empty input produces empty output. Every stage loads each text in full, even
a very long one, using tens of bytes of task memory per character. Different texts with the same id
are treated as separate documents; if they are near duplicates, the one with the smaller digest is
kept.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from papertwine.llm.corpus import read
from papertwine.llm.decontamination import drop_contaminated, split_items
from papertwine.llm.jaccard_join import drop_near_duplicates
from papertwine.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from papertwine.llm.queries import SOURCE_WEIGHT_CYCLE, toxicity_model
from papertwine.llm.repeats import remove_repeats
from papertwine.llm.toxicity import drop_toxic
from papertwine.runtime import build_session, new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in an earlier document and drop documents left with no words."""
    return remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, split_items(read(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document, cycling source weights through 5, 2, 1."""
    return _plan_mix(docs).by_document()


def _plan_mix(docs: DataFrame) -> MixPlan:
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is checkpointed to Parquet under the stage name and read back, so losing an
    executor recomputes at most one stage. ``out_dir`` must be a new directory and defaults to
    one under the shared work directory.
    """
    out_dir = out_dir or new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


def write_shards(spark: SparkSession, out_dir: str) -> None:
    """Write the words sampled by a completed :func:`run` to ``shards`` under its ``out_dir``."""
    last_filter_stage, _ = STAGES[-2]
    _plan_mix(spark.read.parquet(f"{out_dir}/{last_filter_stage}")).write_shards(
        f"{out_dir}/shards"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the results of all stages and the shards"
    )
    arguments = parser.parse_args()
    session = build_session("corpus-pipeline")
    run(session, arguments.data_dir, arguments.out_dir)
    write_shards(session, arguments.out_dir)
