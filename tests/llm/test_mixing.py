"""Test source mixing targets, quotas against sequential Sainte-Lague allocation, and block packing."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from papertwine.llm.corpus import WORD_PATTERN, read
from papertwine.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from papertwine.llm.queries import source_mix
from papertwine.runtime import create_local_df
from tests.llm.made_up import sort_rows_null_safe, documents, make_edge_case_rows

SOURCE_SIZES = {"a": 900, "b": 40, "c": 2500, "d": 7, "e": 300, None: 150}


def corpus(spark):
    texts = [
        (source, "w " * min(size - start, 37))
        for source, size in SOURCE_SIZES.items()
        for start in range(0, size, 37)
    ]
    return documents(
        spark, [(n, text, "en", source) for n, (source, text) in enumerate(texts)]
    )


def run_mixing(docs, **settings):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), MixConfig(**settings)
    )


def compute_expected_targets(sizes):
    """Allocate words by weight, capping each source at 3x its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * words_per_weight > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: weight * words_per_weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_follows_targets(result, input_rows):
    expected_docs = [
        (row[0], len(re.findall(WORD_PATTERN, row[1] or "")), row[3])
        for row in input_rows
    ]
    assert sort_rows_null_safe(
        (row.doc_id, row.size, row.source) for row in result
    ) == sort_rows_null_safe(expected_docs)
    sizes, sampled_words = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    expected_targets = compute_expected_targets(sizes)
    for row in result:
        assert 0 <= row.taken <= 3 * row.size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected_targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_meets_targets_on_sample_data_without_python_udfs(spark, data_dirs):
    rows = read(spark, data_dirs["small"], "documents").collect()
    result = source_mix(spark, data_dirs["small"])
    assert_follows_targets(result.collect(), rows)
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().toString())


def test_edge_case_rows(spark):
    mix = run_mixing(documents(spark, make_edge_case_rows()))
    assert_follows_targets(mix.by_document().collect(), make_edge_case_rows())


@pytest.mark.parametrize(
    ("budget", "block_words"), [(1, 100), (1, 3), (0.02, 100), (2.5, 2048)]
)
def test_meets_targets_to_nearest_word(spark, budget, block_words):
    mix = run_mixing(
        corpus(spark), budget=budget, block_words=block_words, shard_blocks=7
    )
    totals = mix.by_document().groupBy("source", "target").sum("taken").collect()
    assert len(totals) == len(SOURCE_SIZES)
    assert all(
        abs(sampled_words - target) <= 0.5 for _, target, sampled_words in totals
    )


def test_rejects_invalid_config():
    for settings in (
        {"budget": -1},
        {"max_repeats": 0},
        {"block_words": 0},
        {"shard_blocks": 0},
    ):
        with pytest.raises(ValueError, match="budget"):
            MixConfig(**settings)


@pytest.mark.parametrize(("block_words", "shard_blocks"), [(10, 7), (100, 1)])
def test_quotas_match_sequential_sainte_lague_allocation(
    spark, block_words, shard_blocks
):
    mix = run_mixing(corpus(spark), block_words=block_words, shard_blocks=shard_blocks)
    sources = mix.sources.sort("source_no").collect()
    targets = {row.source_no: int(row.target + 0.5) for row in sources}
    allocated, expected = Counter(), Counter()
    while eligible := [
        source
        for source in targets
        if allocated[source] * block_words < targets[source]
    ]:
        next_source = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        expected[allocated.total() // shard_blocks, next_source] += 1
        allocated[next_source] += 1
    assert {
        (row.shard, row.source_no): row.seats for row in mix.quotas.collect()
    } == expected


def test_blocks_have_fixed_size_and_respect_max_repeats(spark):
    mix = run_mixing(corpus(spark), block_words=10, shard_blocks=50)
    doc_sizes = dict(mix.documents.select("doc_id", "size").collect())
    block_sizes, read_counts = Counter(), Counter()
    for chunk in mix.pieces.collect():
        assert (
            0
            <= chunk.first_word
            < chunk.first_word + chunk.n_words
            <= doc_sizes[chunk.doc_id]
        )
        block_sizes[chunk.shard, chunk.slot] += chunk.n_words
        read_counts.update(
            (chunk.doc_id, chunk.first_word + n) for n in range(chunk.n_words)
        )
    last_blocks = {slot.source_no: (shard, slot) for shard, slot in sorted(block_sizes)}
    assert {
        size for block, size in block_sizes.items() if block not in last_blocks.values()
    } == {10}
    for source in mix.sources.collect():
        assert (
            block_sizes[last_blocks[source.source_no]]
            == (int(source.target + 0.5) - 1) % 10 + 1
        )
    assert max(read_counts.values()) == 3


def test_passages_match_planned_word_ranges(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "one\ttwo\n", "en", "books"),
        (30, " uno  dos", "es", "books"),
    ]
    mix = run_mixing(documents(spark, rows), budget=3, block_words=50)
    texts = dict(mix.texts.select("content", "text").collect())
    words = {
        key: re.findall(rf"{WORD_PATTERN}\s*", text or "", re.ASCII)
        for key, text in texts.items()
    }
    expected = [
        (
            *row[:3],
            row.doc_id,
            "".join(words[row.content][row.first_word :][: row.n_words]),
        )
        for row in mix.pieces.collect()
    ]
    assert {"one\ttwo\n", "uno  dos"} <= {row[-1] for row in expected}
    assert sort_rows_null_safe(
        mix.passages().drop("first_word", "n_words").collect()
    ) == sort_rows_null_safe(expected)


def test_writes_each_shard_to_one_file_in_block_order(spark, tmp_path):
    mix = run_mixing(corpus(spark), block_words=10, shard_blocks=50)
    mix.write_shards(f"{tmp_path}/shards")
    shard_ids, block_sizes = [], Counter()
    for file in tmp_path.glob("shards/*.parquet"):
        rows = pq.read_table(file).to_pylist()
        blocks = [(row["shard"], *row["slot"].values()) for row in rows]
        assert blocks == sorted(blocks)
        shard_ids += {row["shard"] for row in rows}
        for block, row in zip(blocks, rows, strict=True):
            assert row["offset"] == block_sizes[block]
            block_sizes[block] += len(row["text"].split())
    assert sorted(shard_ids) == list(range(8))
    assert block_sizes.total() == sum(row.taken for row in mix.by_document().collect())


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_sample(docs, seed):
        return sort_rows_null_safe(
            run_mixing(docs, seed=seed, block_words=20).by_document().collect()
        )

    baseline = collect_sample(corpus(spark), 0)
    assert baseline == collect_sample(corpus(spark).repartition(5, "text", "doc_id"), 0)
    assert baseline != collect_sample(corpus(spark), 1)


def test_skips_unweighted_sources_even_if_budget_is_not_met(spark):
    weights = [("a", 1.0), ("b", 1.0), ("c", 0.0), ("d", None), ("absent", 9.0)]
    mix = mix_sources(
        corpus(spark), create_local_df(spark, weights, "source STRING, weight DOUBLE")
    )
    sampled_words = dict(mix.by_document().groupBy("source").sum("taken").collect())
    assert sampled_words == dict.fromkeys(SOURCE_SIZES, 0) | {"a": 2700, "b": 120}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    mix = run_mixing(documents(spark, rows))
    assert sort_rows_null_safe(mix.by_document().collect()) == [
        (row[0], 0, 0, 0.0, 0, "web") for row in rows
    ]
    assert mix.passages().collect() == []
