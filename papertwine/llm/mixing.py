"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of shards, each with a fixed number of *seats* that hold one block each. Seats
are allocated to the sources with the highest quotients ``target / (2 * seats so far + 1)`` until
each source reaches its target. The method is unbiased by source size, and no source loses a seat as
the total seat count (the *house* size) grows, so every shard has integer quotas and every prefix of
the mix has the target proportions. Each source's documents are concatenated in a seeded order, and
a seeded permutation selects the block for each of its seats.

Only DataFrame functions are used. Documents are range-partitioned rather than partitioned by
source, so source sizes can be arbitrarily skewed. Only the sources table is sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from papertwine.functions.numbers import total
from papertwine.llm.corpus import WORD_PATTERN
from papertwine.operators.ranking import with_positions
from papertwine.operators.skew import lookup_join
from papertwine.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    spread,
    with_column_no_inline,
)

# The Mersenne prime 2 ** 61 - 1. It is coprime to any number of blocks.
_PRIME = (1 << 61) - 1
_PIECE_COLUMNS = ["offset", "row_id", "doc_id", "content", "first_word", "n_words"]
_WORD_AND_SPACE = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Word budget, repetition limit, and block and shard sizes for a mix.

    The mix contains ``budget`` times the corpus word count and uses no word more than
    ``max_repeats`` times. Each block has ``block_words`` words, except that each source's last
    block is truncated at its target. Targets are met exactly, regardless of source or corpus size.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget cannot be negative; repeats and sizes must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The source targets, shard quotas and document slices that define a mix.

    ``sources``: ``source_no, source, source_size, target``.
    ``quotas``: ``shard, source_no, first_seat, seats``.
    ``pieces``, the manifest of document slices: ``shard, slot, offset, row_id, doc_id, content,
    first_word, n_words``. Pieces with the same ``slot`` form a block, each starting at word
    ``offset`` within it. Sorting by slot interleaves a shard's sources evenly. ``content`` is a
    hash of the text.
    """

    texts: DataFrame
    documents: DataFrame
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int

    def by_document(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row."""
        sampled_counts_df = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts_df, "row_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def passages(self) -> DataFrame:
        """Return ``shard, slot, offset, doc_id, first_word, n_words, text`` for each piece.

        Whitespace after each word is preserved. Each document is tokenized once, regardless of how
        many pieces reference it.
        """
        join_key = struct("doc_id", "content").alias("key")
        piece_struct = struct(
            "shard", "slot", "offset", "doc_id", "first_word", "n_words"
        )
        doc_pieces_df = self.pieces.groupBy("row_id", join_key).agg(
            collect_list(piece_struct).alias("cuts")
        )
        joined_df = lookup_join(
            doc_pieces_df,
            self.texts.select(join_key, "text").dropDuplicates(["key"]),
            ["key"],
        )
        words = regexp_extract_all("text", lit(_WORD_AND_SPACE), 0)

        def with_text(piece: Column) -> Column:
            span = (piece.first_word + 1).cast("int"), piece.n_words.cast("int")
            return piece.withField("text", array_join(F.slice("words", *span), ""))

        tokenized_df = with_column_no_inline(joined_df, "words", words)
        return tokenized_df.select(inline(transform("cuts", with_text)))

    def write_shards(self, path: str) -> None:
        """Write :meth:`passages` as Parquet to a new ``path``, each shard contiguous and sorted."""
        shards_df = spread(self.passages(), "shard")
        shards_df.sortWithinPartitions("shard", "slot", "offset").write.parquet(path)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code point order, null last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(cycle)])
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id, source, text``) using ``weights`` (``source, weight``).

    Targets are capped at the repetition limit, and the excess is redistributed to the other sources
    by weight. Null is treated as a regular source. Sources with no positive weight or no words get
    no allocation. Null texts have zero words. Every row counts as a document, even with a null or
    duplicate ID. Quotient ties are broken by source name in code point order. Other columns are
    ignored, and empty input produces an empty mix. Long documents span multiple blocks.
    The result is deterministic.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("row_id")
    texts_df = docs.select(
        "doc_id", "source", "text", xxhash64("text").alias("content")
    )
    doc_sizes_df = materialize(
        texts_df.select("doc_id", "source", "content", word_count, row_id)
    )
    block_size = config.block_words
    sources_df = materialize(_compute_targets(doc_sizes_df, weights, config))
    allocations_df = _compute_source_allocations(sources_df, block_size)
    totals_df = allocations_df.agg(count("*"), total("supply"), total("claim"))
    n_sources, total_words, total_blocks = totals_df.first()
    lookup_df = allocations_df.hint(
        "broadcast" if n_sources <= MAX_BROADCAST_ROWS else "merge"
    )
    documents_df = doc_sizes_df.join(
        lookup_df.withColumnRenamed("source", "name"), expr("source <=> name")
    )
    quotas_df = _compute_shard_quotas(
        allocations_df.filter("claim > 0"),
        n_sources,
        total_words,
        total_blocks,
        config.shard_blocks,
    )
    pieces_df = (
        _split_into_blocks(documents_df, config)
        .join(
            _select_blocks(quotas_df.join(lookup_df, "source_no"), config),
            ["source_no", "block"],
        )
        .withColumn("n_words", expr("least(n_words, room - offset)"))
        .filter("n_words > 0")
    )
    return MixPlan(
        texts_df,
        documents_df,
        sources_df,
        quotas_df,
        pieces_df.select("shard", "slot", *_PIECE_COLUMNS),
        block_size,
    )


def _compute_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count using closed-form water-filling.

    Sources saturate in order of capacity per unit weight. Assuming all earlier sources are
    saturated gives a candidate level for each source: the remaining budget divided by the remaining
    weight. The actual level is the maximum of these candidates.
    """
    source_weights_df = weights.groupBy(col("source").alias("name")).agg(
        F.max("weight").alias("weight")
    )
    sources_df = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, expr("source <=> name"), "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn(
            "capacity", expr(f"if(weight > 0, {config.max_repeats} * source_size, 0)")
        )
    )
    source_order = col("source").asc_nulls_last()
    saturation_window = Window.orderBy(try_divide("capacity", "weight"), source_order)
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = config.budget * F.sum("source_size").over(all_rows)
    level = try_divide(
        budget - coalesce(F.sum("capacity").over(preceding_rows), lit(0)),
        F.sum("weight").over(all_rows)
        - coalesce(F.sum("weight").over(preceding_rows), lit(0)),
    )
    target = least("capacity", F.max("level").over(all_rows) * col("weight"))
    return sources_df.withColumn("level", level).select(
        row_number().over(Window.orderBy(source_order)).alias("source_no"),
        "source",
        "source_size",
        target.alias("target"),
    )


def _compute_source_allocations(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Add each source's rounded word target (``supply``) and required block count (``claim``)."""
    rounded_df = sources_df.withColumn("supply", F.round("target").cast("long"))
    return rounded_df.withColumn(
        "claim", expr(f"(supply + {block_size - 1}) DIV {block_size}")
    )


def _compute_shard_quotas(
    sources_df: DataFrame,
    n_sources: int,
    total_words: int,
    total_blocks: int,
    shard_blocks: int,
) -> DataFrame:
    """Compute each source's seats per shard as the difference between cumulative allocations.

    Rounding the shares of a house size reduced by half a seat per source gives a lower bound on
    each allocation, and increasing it by the same amount gives an upper bound. Only the few seats
    between the bounds are ranked by quotient, so shards can be computed in parallel.
    """
    n_shards = math.ceil(total_blocks / shard_blocks)
    share = f"supply / {max(total_words, 1)}"
    slack = n_sources / 2 + 1
    shard_window = Window.partitionBy("shard")
    lower_bound = (
        f"least(greatest(floor({share} * (house - {slack}) + 0.5), 0), claim - 1)"
    )
    quotient = expr("if(seat < claim, supply / (2 * seat + 1), 0)")
    quotient_window = shard_window.orderBy(quotient.desc(), "source_no")
    previous_total = lag("total", 1, 0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    source_shards_df = sources_df.selectExpr(
        "*", f"explode(sequence(0L, {n_shards}L)) AS shard"
    )
    return (
        spread(source_shards_df.filter(col("shard") < n_shards), "shard")
        .withColumn(
            "house", least((col("shard") + 1) * shard_blocks, lit(total_blocks))
        )
        .withColumn("sure", expr(lower_bound))
        .withColumn("open", col("house") - F.sum("sure").over(shard_window))
        .withColumn(
            "seat", expr(f"explode(sequence(sure, ceil({share} * (house + {slack}))))")
        )
        .withColumn("won", row_number().over(quotient_window) <= col("open"))
        .groupBy("shard", "source_no")
        .agg((F.min("sure") + count_if("won")).alias("total"))
        .withColumn("first_seat", previous_total)
        .selectExpr("shard", "source_no", "first_seat", "total - first_seat AS seats")
        .filter("seats > 0")
    )


def _select_blocks(quotas_df: DataFrame, config: MixConfig) -> DataFrame:
    """Select a source block for each seat, along with the words left in its target (``room``).

    Blocks are sampled without replacement in epochs (``lap``) of roughly the source's length, each
    ordered by a seeded affine permutation. An epoch is exhausted before the next one starts.
    The partial block at the end of the source's last allowed repeat is selected last.
    """
    block_size = config.block_words
    n_full_blocks = f"({config.max_repeats} * source_size DIV {block_size})"
    shift = f"pmod(xxhash64({config.seed}, source, lap_start), lap_blocks)"
    stride = f"CAST({_PRIME} % lap_blocks AS DECIMAL(18))"
    permuted_block = (
        f"lap_start + bigint(({stride} * (seat - lap_start) + {shift}) % lap_blocks)"
    )
    return (
        spread(quotas_df, "shard", "source_no")
        .withColumn(
            "seat", expr("explode(sequence(first_seat, first_seat + seats - 1))")
        )
        .withColumn("lap", expr(f"greatest(source_size DIV {block_size}, 1)"))
        .withColumn("lap_start", expr("seat - seat % lap"))
        .withColumn(
            "lap_blocks", expr(f"greatest(least(lap, {n_full_blocks} - lap_start), 1)")
        )
        .selectExpr(
            "shard",
            "source_no",
            "struct((2 * seat + 1) / supply AS turn, source_no) AS slot",
            f"supply - seat * {block_size} AS room",
            f"if(seat < {n_full_blocks}, {permuted_block}, seat) AS block",
        )
        # Use a sort-merge join: Spark's size estimate ignores the explode to one row per seat.
        .hint("merge")
    )


def _split_into_blocks(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents at their source's block boundaries, across all allowed repeats."""
    block_size = config.block_words
    shuffle_key = expr(f"xxhash64({config.seed}, doc_id) AS lot")
    keyed_df = documents_df.filter("size > 0").select(
        "source_no", shuffle_key, "doc_id", "size", "content", "row_id"
    )
    positioned_df = with_positions(
        keyed_df, ["source_no"], keyed_df.columns[1:], col("size")
    )
    return (
        positioned_df.withColumn(
            "repeat", expr(f"explode(sequence(0, {config.max_repeats - 1}))")
        )
        .withColumn("start", expr("position + repeat * group_weight"))
        .withColumn("end", expr("start + size"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start DIV {block_size}, (end - 1) DIV {block_size}))"
            ),
        )
        .withColumn("first_word", expr(f"greatest(block * {block_size} - start, 0)"))
        .withColumn(
            "n_words",
            expr(f"least(end, (block + 1) * {block_size}) - start - first_word"),
        )
        .withColumn("offset", expr(f"start + first_word - block * {block_size}"))
        .select("source_no", "block", *_PIECE_COLUMNS)
    )
