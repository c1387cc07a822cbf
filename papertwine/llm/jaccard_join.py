"""Jaccard similarity self-join of a corpus on word n-grams, using MinHash LSH banding.

Exact duplicates are collapsed into one weighted text. Texts that match on a band of their MinHash
signatures share a bucket, and each bucket is keyed by its smallest text id, the *leader*. A text is
replicated per distinct leader rather than per band or candidate pair. Each pair is verified on the
full n-gram sets, under the leader of the first band that it shares.

Each leader's texts are split into blocks of bounded size, and each pair of blocks, a *tile*, is
compared in its own task. A tile emits a link count and one spanning edge per text, so a large group
of near-duplicates never expands into a row per pair. Counting links still requires every tile, but
finding connected components can skip tiles whose texts are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    size,
    struct,
)

from papertwine.functions.numbers import total
from papertwine.llm import arrays
from papertwine.llm.corpus import DOCUMENT_COLUMNS, digest, row_key, drop_rows_by_key
from papertwine.llm.texts import (
    TextBatch,
    arrow_schema,
    to_list_array,
    apply_text_udf,
    iter_text_batches,
)
from papertwine.operators.components import connected_components
from papertwine.operators.skew import lookup_join
from papertwine.runtime import (
    broadcast_if_small,
    has_rows,
    spread,
    get_parallelism,
    materialize_iteration,
)

# Approximate block size for short texts; blocks of long texts hold fewer.
_TEXTS_PER_BLOCK = 512
# Blocks can shrink to this size when a group has fewer tiles than there are tasks.
_MIN_BLOCK_TEXTS = 128
# Above this many blocks per leader, it is cheaper to find components within each block first.
_MANY_BLOCKS_THRESHOLD = 8
_MAX_MATRIX_CELLS = 1 << 22
_MAX_BANDS = 63


class LshBanding(NamedTuple):
    """The layout of a MinHash signature: ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class JaccardConfig:
    """Texts are linked if the Jaccard similarity of their word n-grams is at least ``threshold``.

    ``words`` is the n-gram length; a shorter text has a single n-gram of all its words. Words are
    split on ASCII whitespace and are not normalized. ``recall`` is the probability of finding a
    pair exactly at the threshold, and rises steeply above it. ``block_bytes`` limits the amount
    of text that one task compares.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    max_hashes: int = 256
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.words >= 1):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and words positive"
            )

    def banding(self) -> LshBanding:
        """Return the most selective banding that meets ``recall``: longest bands, then fewest."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, min(self.max_hashes // rows, _MAX_BANDS) + 1):
                if LshBanding(bands, rows).recall(self.threshold) >= self.recall:
                    return LshBanding(bands, rows)
        raise ValueError("no banding reaches this recall at this threshold")


class JaccardJoin:
    """Finds near-duplicate links among the rows of ``docs``, reading only ``doc_id`` and ``text``.

    Null, empty and blank texts have no n-grams or links. Every row counts as a document, even with
    a null or duplicate id, so duplicate rows are linked copies. Empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, config: JaccardConfig = JaccardConfig()):
        self._docs = docs.select("doc_id", "text")
        self._rule = config
        self._rows = materialize_iteration(
            self._docs.select(
                "doc_id",
                digest(col("text")).alias("digest"),
                octet_length("text").alias("size"),
                _band_hashes(col("text"), config).alias("bands"),
            )
        )
        self._texts = materialize_iteration(
            self._rows.filter(size("bands") > 0)
            .groupBy("digest", "size", "bands")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("text_id", monotonically_increasing_id())
        )
        self._seats = materialize_iteration(_seats(self._texts))

    def pairs(self) -> DataFrame:
        """Return ``left_id, right_id, similarity`` for every link between two distinct texts.

        Each text is identified by its smallest ``doc_id``, which is ``copy_of`` in :meth:`classes`.
        """
        fields = "left_id BIGINT, right_id BIGINT, similarity DOUBLE"
        return self._verify(self._all_tiles(), _Tile.pairs, fields)

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links, copy_of`` for every row.

        A class is a connected component, identified by its smallest id. ``n_links`` counts the
        other rows that meet the similarity threshold with this one, including exact duplicates.
        """
        summaries = self._summarize(self._all_tiles())
        link_counts = summaries.groupBy("text_id").agg(F.sum("links").alias("links"))
        text_classes = self._with_firsts(summaries).join(link_counts, "text_id", "left")
        return self._rows.join(text_classes, "digest", "left").selectExpr(
            "doc_id",
            "coalesce(first.doc_id, doc_id) AS class_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(copy_of, doc_id) AS copy_of",
        )

    def firsts(self) -> DataFrame:
        """Return each non-blank row's ``key``, with ``is_first`` marking class representatives."""
        is_first = expr("digest = first.digest AND doc_id <=> first.doc_id AS is_first")
        rows = self._rows.join(self._with_firsts(self._connect()), "digest")
        return rows.select(_row_key_column(col("digest")), is_first)

    def _with_firsts(self, summaries: DataFrame) -> DataFrame:
        """Return each text with its class representative in the ``first`` column."""
        texts = self._texts.join(_find_components(summaries), "text_id", "left")
        texts = texts.withColumn("component", coalesce("component", "text_id"))
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        texts = lookup_join(
            texts, texts.groupBy("component").agg(representative), ["component"]
        )
        return texts.selectExpr(
            "text_id", "digest", "doc_id AS copy_of", "copies", "first"
        )

    def _connect(self) -> DataFrame:
        """Summarize enough tiles to produce the same connected components as all tiles would."""
        tiles = self._all_tiles()
        if not has_rows(tiles.filter(col("blocks") > _MANY_BLOCKS_THRESHOLD)):
            return self._summarize(tiles)
        intra_block = self._summarize(tiles.withColumn("others", array("block")))
        members = tiles.filter("blocks > 1").select(self._seats.columns)
        members = materialize_iteration(
            members.join(_find_components(intra_block), "text_id", "left")
        )
        sizes = (
            members.dropna(subset="component").groupBy("leader", "component").count()
        )
        largest = sizes.groupBy("leader").agg(
            F.max(struct("count", "component")).alias("most")
        )
        flagged = lookup_join(members, largest, ["leader"], "left").selectExpr(
            *self._seats.columns, "(component = most.component) IS TRUE AS is_connected"
        )
        return intra_block.unionByName(self._summarize(self._tiles(flagged)))

    def _all_tiles(self) -> DataFrame:
        return self._tiles(self._seats.withColumn("is_connected", lit(False)))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign each (text, leader) row a ``block`` and the blocks to compare with (``others``).

        Texts flagged as connected go in the last blocks, which are not compared with each other.
        """
        max_bytes = self._rule.block_bytes
        target_blocks = lit(
            math.ceil(math.sqrt(2 * get_parallelism(members.sparkSession)))
        )

        def count_blocks(condition: Column) -> Column:
            num_texts = count_if(condition)
            total_bytes = total(
                greatest("size", lit(max_bytes // _TEXTS_PER_BLOCK)), condition
            )
            parallel_blocks = least(ceil(num_texts / _MIN_BLOCK_TEXTS), target_blocks)
            return least(
                greatest(ceil(total_bytes / max_bytes), parallel_blocks), num_texts
            )

        unconnected = count_blocks(~col("is_connected"))
        connected = count_blocks(col("is_connected"))
        counts = unconnected.alias("open"), (unconnected + connected).alias("blocks")
        block_hash = "xxhash64(leader, digest)"
        return lookup_join(
            members, members.groupBy("leader").agg(*counts), ["leader"]
        ).selectExpr(
            "*",
            f"if(is_connected, open + pmod({block_hash}, blocks - open), pmod({block_hash}, open)) AS block",
            "if(open = 0, array(), sequence(0L, if(is_connected, open, blocks) - 1)) AS others",
        )

    def _summarize(self, tiles: DataFrame) -> DataFrame:
        fields = "text_id BIGINT, root BIGINT, links BIGINT"
        return materialize_iteration(self._verify(tiles, _Tile.summary, fields))

    def _verify(
        self, tiles: DataFrame, output_fn: Callable[[_Tile], list], fields: str
    ) -> DataFrame:
        config, schema = self._rule, arrow_schema(fields)

        def verify_tile(rows: pa.Table) -> pa.Table:
            return pa.table(output_fn(_Tile(rows, config)), schema=schema)

        tile_keys = ["leader", "low", "high"]
        tile_rows = (
            tiles.select("*", _row_key_column(col("digest")))
            .join(
                self._docs.select(_row_key_column(digest(col("text"))), "text"), "key"
            )
            .withColumn("other", explode("others"))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .select(
                *tile_keys,
                "block",
                "text_id",
                "doc_id",
                "copies",
                "led",
                "bands",
                "text",
            )
        )
        return (
            spread(tile_rows, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(verify_tile, fields)
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each :class:`JaccardJoin` class.

    Null ids sort last. Ties between rows with the same id are broken arbitrarily but
    deterministically. Texts without words are all kept. Only the document columns are returned.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    keys_to_drop = materialize_iteration(
        JaccardJoin(docs, config)
        .firsts()
        .groupBy("key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    # Duplicate rows share a key, so drop them all and restore one row per class representative.
    keys_to_restore = broadcast_if_small(keys_to_drop.filter("is_first").select("key"))
    row_num = row_number().over(
        Window.partitionBy("key").orderBy("lang", "source", "n_chars")
    )
    restored = (
        docs.select("*", _row_key_column(digest(col("text"))))
        .join(keys_to_restore, "key", "semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return drop_rows_by_key(docs, keys_to_drop.select("key")).unionByName(
        restored.select(docs.columns)
    )


class _Tile:
    """The links between two blocks of texts with the same leader, or within one block."""

    def __init__(self, rows: pa.Table, config: JaccardConfig):
        self.rows = rows.take(
            np.unique(rows["text_id"].to_numpy(), return_index=True)[1]
        )
        blocks = self.rows["block"].to_numpy()
        low, high = (
            np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")
        )
        candidates = self._candidates(low, high)
        if np.array_equal(low, high):
            candidates = np.triu(candidates, 1)
        similarity = np.zeros(candidates.shape)
        if candidates.any():
            similarity = self._similarities(low, high, config.words)
        left, right = np.nonzero(candidates & (similarity >= config.threshold))
        self.left = low[left]
        self.right = high[right]
        self.similarity = similarity[left, right]

    def pairs(self) -> list:
        """Return the two document ids and the similarity of each link."""
        ids = [
            self.rows["doc_id"].cast(pa.int64()).take(side)
            for side in (self.left, self.right)
        ]
        min_ids = pc.min_element_wise(*ids)
        max_ids = pc.max_element_wise(*ids, skip_nulls=False)
        return [min_ids, max_ids, self.similarity]

    def summary(self) -> list:
        """Return each linked text's id, component root and linked row count within this tile."""
        ids = self.rows["text_id"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        src = np.r_[self.left, self.right]
        dst = np.r_[self.right, self.left]
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, src, copies[dst])
        roots = np.arange(len(ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return [
            ids[link_counts > 0],
            ids[roots[link_counts > 0]],
            link_counts[link_counts > 0],
        ]

    def _candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose first shared band belongs to this tile's leader."""
        bands = (
            pc.list_flatten(self.rows["bands"]).to_numpy().reshape(len(self.rows), -1)
        )
        matches = bands[low, None] == bands[None, high]
        leader_bitmask = self.rows["led"].to_numpy()[low, None]
        return matches.any(axis=2) & (leader_bitmask >> matches.argmax(axis=2) & 1 == 1)

    def _similarities(
        self, low: np.ndarray, high: np.ndarray, words: int
    ) -> np.ndarray:
        """Compute Jaccard similarities from a product of the shared n-gram incidence matrix."""
        ngram_sets = [
            np.unique(ngrams[start:end])
            for _, texts in iter_text_batches(self.rows["text"])
            for ngrams, offsets in [_hash_word_ngrams(texts, words)]
            for start, end in pairwise(offsets)
        ]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        ngrams = np.concatenate(ngram_sets)
        order = np.argsort(ngrams)
        doc_freq = np.diff(arrays.run_offsets(ngrams[order]))
        texts = arrays.segment_ids(arrays.lengths_to_offsets(sizes))[
            order[np.repeat(doc_freq > 1, doc_freq)]
        ]
        offsets = arrays.lengths_to_offsets(doc_freq[doc_freq > 1])
        intersection = np.zeros((len(low), len(high)))
        chunk_size = math.ceil(_MAX_MATRIX_CELLS / len(ngram_sets))
        for chunk_start in range(0, len(offsets) - 1, chunk_size):
            chunk = offsets[chunk_start : chunk_start + chunk_size + 1]
            matrix = np.zeros((len(ngram_sets), len(chunk) - 1), np.float32)
            matrix[texts[chunk[0] : chunk[-1]], arrays.segment_ids(chunk)] = 1
            intersection += matrix[low] @ matrix[high].T
        return intersection / (sizes[low, None] + sizes[high] - intersection)


def _seats(texts: DataFrame) -> DataFrame:
    """Return one row per (text, leader); ``led`` is a bitmask of the bands with that leader."""
    buckets = texts.select("text_id", posexplode("bands").alias("band", "bucket"))
    leaders = (
        buckets.groupBy("bucket")
        .agg(F.min("text_id").alias("leader"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    return (
        lookup_join(buckets, leaders, ["bucket"])
        .groupBy("text_id", "leader")
        .agg(expr("bit_or(shiftleft(1L, band)) AS led"))
        .join(texts, "text_id")
    )


def _find_components(summaries: DataFrame) -> DataFrame:
    edges = summaries.filter("text_id != root").selectExpr("text_id AS a", "root AS b")
    return connected_components(edges).toDF("text_id", "component")


def _row_key_column(text_digest: Column) -> Column:
    return row_key(col("doc_id"), text_digest).alias("key")


def _hash_word_ngrams(texts: TextBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and their per-text offsets."""
    words = texts.words()
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    mask = arrays.spans_to_mask(
        words.bounds[:-1], words.bounds[:-1] + ngram_counts, words.bounds[-1]
    )
    hashes = arrays.ngram_hashes(words.hashes(), words.bounds, n)[-1]
    return hashes[mask], arrays.lengths_to_offsets(ngram_counts)


def _band_hashes(text: Column, config: JaccardConfig) -> Column:
    """Return one hash per band of the text's MinHash signature; empty if it has no words."""
    bands, rows = config.banding()
    factors = arrays.mix64(np.arange(bands * rows)).astype(np.uint32) | 1

    def hash_bands(texts: TextBatch) -> list:
        ngrams, offsets = _hash_word_ngrams(texts, config.words)
        has_ngrams = np.diff(offsets) > 0
        starts = offsets[:-1][has_ngrams]
        values = arrays.mix64(ngrams).astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )
        hashes = arrays.mix64(np.arange(bands))[:, None]
        for row in minhashes.reshape(rows, bands, len(starts)):
            hashes = arrays.mix64(hashes + row)
        return [
            to_list_array(
                hashes.T.ravel().view(np.int64),
                arrays.lengths_to_offsets(has_ngrams * bands),
            )
        ]

    return apply_text_udf(hash_bands, "bands ARRAY<BIGINT>", text)["bands"]
