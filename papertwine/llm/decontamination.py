"""Benchmark decontamination: detect test items that have leaked into training documents.

Items are split into short chunks and indexed with BM25. Terms are word trigrams, whose posting
lists are short even for stop words, so a larger benchmark adds little work. Each document is split
into overlapping passages, and each passage is a query that retrieves all chunks above a threshold.
A few shared words do not prove a leak, so each retrieved item is then verified by measuring how
much of its question and of its answer appears, in the same order, in that part of the document.

Words are lowercased alphanumeric runs, so markup and punctuation do not affect matching. In scripts
without spaces, each letter is a word. The index is sent to the tasks that process the documents,
in shards of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    split,
    substring_index,
    when,
    xxhash64,
)

from papertwine.llm import arrays
from papertwine.llm.bm25 import Bm25Index
from papertwine.llm.corpus import DOCUMENT_COLUMNS, digest
from papertwine.llm.texts import TextBatch, to_list_array, apply_text_udf
from papertwine.runtime import (
    broadcast_if_small,
    materialize,
    union_all,
    materialize_iteration,
)

_LEAKS_TYPE = (
    "ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE, question_overlap: DOUBLE,"
    " answer_overlap: DOUBLE, start: BIGINT, end: BIGINT>>"
)
TERM_WORDS = 3
_ITEM_COLUMNS = ["item_id", "question", "answer"]

log = logging.getLogger("papertwine")


@dataclass(frozen=True)
class LeakConfig:
    """Configuration for leak detection.

    Chunks are half as long as ``excerpt_words``, so every such excerpt contains a full chunk.
    Passages overlap enough for that chunk to fall entirely within one of them. A chunk is retrieved
    at ``min_score`` times its self-score; the default corresponds to about one shared 4-gram.
    Overlap is the fraction of question or answer words covered by n-grams of ``run_words`` that
    also occur in the document; a shorter answer must match in full. One of the two overlaps must
    reach ``min_overlap``, and together they must cover ``min_words`` words, or all of a shorter
    item. A contiguous excerpt of ``excerpt_words`` is always a leak, regardless of the item's
    length and even if it spans the question and the answer.
    Items shorter than ``run_words`` cannot be distinguished from chance matches; see
    :func:`find_unsearchable_items`.
    """

    min_score: float = 0.38
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    excerpt_words: int = 13
    passage_words: int = 64
    max_index_words: int = 2_000_000

    def __post_init__(self) -> None:
        if not TERM_WORDS <= self.run_words <= self.piece_words < self.passage_words:
            raise ValueError(
                "a run must hold three words, a piece a run, and a passage a piece"
            )

    @property
    def piece_words(self) -> int:
        """The number of words per indexed chunk."""
        return (self.excerpt_words + 1) // 2


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` and return ``item_id, question, answer``.

    The question ends at the last question mark. Without one, it is the first half of the words.
    """
    text = col("text")
    words = split(text, r"\s+")
    midpoint = ceil(size(words) / 2).cast("int")
    answer_suffix = substring_index(text, "?", -1)
    has_question_mark = text.contains("?")
    return benchmark.select(
        "item_id",
        when(has_question_mark, left(text, length(text) - length(answer_suffix)))
        .otherwise(array_join(F.slice(words, 1, midpoint), " "))
        .alias("question"),
        when(has_question_mark, answer_suffix)
        .otherwise(array_join(F.slice(words, midpoint + 1, midpoint), " "))
        .alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Search ``docs`` for benchmark items and return ``doc_id, leaks`` for every row.

    ``items`` must have the columns ``item_id, question, answer``. Each leak contains the
    ``item_id``, the best retrieval ``score``, both overlaps and the matched span in code points.
    An overlap is null if the item lacks that field.

    Null and empty texts have no leaks, and neither does any text if ``items`` is empty. Empty
    ``docs`` gives an empty result. Items are deduplicated, and tied items are all reported. Null
    and duplicate IDs are passed through; other columns are ignored. A task loads each text fully
    into memory, using about 30 times its size. Logs a warning if any items are too short to
    search for.
    """
    return _with_leaks(docs.select("doc_id", "text"), items, config).drop("text")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak and return the document columns."""
    annotated_docs = _with_leaks(docs.select(DOCUMENT_COLUMNS), items, config)
    return annotated_docs.filter(size("leaks") == 0).drop("leaks")


def find_unsearchable_items(
    items: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``item_id, question, answer`` for items with fewer than ``run_words`` words."""
    return (
        _tokenize_items(items)
        .filter(size("words") < config.run_words)
        .select(_ITEM_COLUMNS)
    )


def _with_leaks(docs: DataFrame, items: DataFrame, config: LeakConfig) -> DataFrame:
    def search_shard(shard: _IndexShard) -> Column:
        return apply_text_udf(shard.leaks, f"leaks {_LEAKS_TYPE}", col("text"))["leaks"]

    # Materialize just the leaks of every shard but the last, so no task holds multiple shards.
    join_key = digest(col("text")).alias("key")
    empty_leaks = array().cast(_LEAKS_TYPE)
    shard_leaks, prior_results = None, []
    for shard in _iter_index_shards(items, config):
        if shard_leaks is not None:
            prior_results.append(
                materialize_iteration(
                    docs.select(join_key, explode(shard_leaks).alias("leak")).distinct()
                )
            )
        shard_leaks = search_shard(shard)
    result = docs.withColumn(
        "leaks", empty_leaks if shard_leaks is None else shard_leaks
    )
    if prior_results:
        prior_leaks = (
            union_all(prior_results)
            .groupBy("key")
            .agg(collect_list("leak").alias("earlier"))
        )
        result = result.select("*", join_key).join(
            broadcast_if_small(materialize_iteration(prior_leaks)), "key", "left"
        )
        result = result.withColumn(
            "leaks", concat("leaks", coalesce("earlier", empty_leaks))
        )
    return result.select(*docs.columns, sort_array("leaks").alias("leaks"))


def _iter_index_shards(items: DataFrame, config: LeakConfig) -> Iterator[_IndexShard]:
    """Build and yield the index shards one at a time."""
    items = materialize(_tokenize_items(items).drop("question", "answer"))
    item_length = size("words")
    is_searchable = item_length >= config.run_words
    agg_exprs = count_if(~is_searchable), count_if(is_searchable), F.sum(item_length)
    unsearchable_count, item_count, word_count = items.agg(*agg_exprs).first()
    if unsearchable_count:
        log.warning(
            "%d items are too short to look for; see unsearchable_items",
            unsearchable_count,
        )
    num_shards = math.ceil((word_count or 0) / config.max_index_words)
    shard_id = pmod(xxhash64("item_id", "words"), lit(max(num_shards, 1)))
    items = items.filter(is_searchable).withColumn("part", shard_id)
    doc_freq = count("*")
    # Compute IDF over all items so that scores don't depend on how the index is sharded.
    global_idf = (
        items.select("part", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(
            log1p((item_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
            collect_set("part").alias("parts"),
        )
    )
    for shard_id in range(num_shards):
        shard_items = items.filter(col("part") == shard_id).drop("terms").toArrow()
        if shard_items.num_rows:
            shard_idf = (
                global_idf.filter(array_contains("parts", shard_id))
                .drop("parts")
                .toArrow()
            )
            yield _IndexShard(shard_items, shard_idf, config)


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate items and add hashed ``words`` and ``terms``.

    Also adds ``asked``, the number of words in the question.
    """

    def hash_tokens(texts: TextBatch) -> list:
        words = texts.tokens()
        hashes = words.hashes()
        starts = np.flatnonzero(arrays.valid_window_mask(words.bounds, TERM_WORDS))
        terms = arrays.rolling_hashes(hashes, TERM_WORDS)[starts]
        return [
            to_list_array(hashes.view(np.int64), words.bounds),
            to_list_array(terms.view(np.int64), np.searchsorted(starts, words.bounds)),
        ]

    def tokenize(text: Column) -> Column:
        return apply_text_udf(
            hash_tokens, "words ARRAY<BIGINT>, terms ARRAY<BIGINT>", text
        )

    return (
        items.select(col("item_id").cast("long"), "question", "answer")
        .distinct()
        .withColumn("whole", tokenize(concat_ws(" ", "question", "answer")))
        .withColumn("asked", size(tokenize(col("question"))["words"]))
        .select(*_ITEM_COLUMNS, "whole.*", "asked")
    )


def _sliding_windows(
    offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment IDs, starts and ends of sliding windows over each segment.

    The last window of a segment is aligned with the segment's end.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, 1 - -np.maximum(lengths - width, 0) // stride, 0)
    segment_ids = arrays.segment_ids(arrays.lengths_to_offsets(counts))
    ends = np.minimum(
        offsets[segment_ids] + stride * arrays.concat_ranges(0, counts) + width,
        offsets[segment_ids + 1],
    )
    return segment_ids, np.maximum(ends - width, offsets[segment_ids]), ends


class _IndexShard:
    """One shard of the BM25 index, with its items' word hashes for verification."""

    def __init__(self, items: pa.Table, idf_table: pa.Table, config: LeakConfig):
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)
        self._bounds = arrays.lengths_to_offsets(
            pc.list_value_length(items["words"]).to_numpy()
        )
        self._piece_items, starts, ends = _sliding_windows(
            self._bounds, config.piece_words, config.piece_words
        )
        term_counts = ends - starts - TERM_WORDS + 1
        hashes = arrays.rolling_hashes(self._words, TERM_WORDS)[
            arrays.concat_ranges(starts, term_counts)
        ]
        self._vocabulary, terms = np.unique(hashes, return_inverse=True)
        row_idx, vocab_idx = arrays.lookup_sorted(
            self._vocabulary, idf_table["term"].to_numpy().view(np.uint64)
        )
        idf = idf_table["idf"].to_numpy()[row_idx[np.argsort(vocab_idx)]]
        chunk_ids = arrays.segment_ids(arrays.lengths_to_offsets(term_counts))
        self._index = Bm25Index(
            terms, chunk_ids, idf, config.piece_words - TERM_WORDS + 1
        )

    @cached_property
    def _occupied(self) -> np.ndarray:
        return arrays.build_occupancy_filter(self._vocabulary)

    def leaks(self, texts: TextBatch) -> list:
        """Retrieve candidate items for each text and return the verified leaks."""
        words, config = texts.tokens(), self._rule
        hashes = words.hashes()
        stride = config.passage_words - config.piece_words + 1
        passage_to_text, starts, ends = _sliding_windows(
            words.bounds, config.passage_words, stride
        )
        candidates = defaultdict(list)
        hits = self._index.search(
            *self._queries(hashes, starts, ends), config.min_score
        )
        for passage_idx, chunk_idx, score in hits:
            item_idx = self._piece_items[chunk_idx]
            candidates[passage_to_text[passage_idx], item_idx].append(
                (starts[passage_idx], ends[passage_idx], score)
            )

        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), passages in candidates.items():
            hit_starts, hit_ends, scores = zip(*passages, strict=True)
            margin = self._bounds[item_idx + 1] - self._bounds[item_idx]
            start = max(min(hit_starts) - margin, words.bounds[text_idx])
            end = min(max(hit_ends) + margin, words.bounds[text_idx + 1])
            if verified := self._verify(item_idx, hashes[start:end]):
                *overlaps, first, last = verified
                span = np.array([words.starts[start + first], words.ends[start + last]])
                span = (span - texts.bounds[text_idx]).tolist()
                leaks[text_idx].append(
                    (self._ids[item_idx], max(scores), *overlaps, *span)
                )
        return [leaks]

    def _queries(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct indexed terms of each passage and the per-passage offsets."""
        trigrams = arrays.rolling_hashes(hashes, TERM_WORDS)
        positions, terms = arrays.lookup_sorted(
            self._vocabulary, trigrams, self._occupied
        )
        term_starts = np.searchsorted(positions, starts)
        term_counts = np.maximum(
            np.searchsorted(positions, ends - TERM_WORDS + 1) - term_starts, 0
        )
        passage_keys = np.arange(len(starts) + 1) << 32
        keys = np.unique(
            np.repeat(passage_keys[:-1], term_counts)
            | terms[arrays.concat_ranges(term_starts, term_counts)]
        )
        return keys & 0xFFFFFFFF, np.searchsorted(keys, passage_keys)

    def _verify(self, item_idx: int, doc_words: np.ndarray) -> tuple | None:
        """Return both overlaps and the first and last matched positions, or None if not a leak."""
        item_words = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        excerpt_mask, match_positions = _find_shared_runs(
            item_words, doc_words, self._rule.excerpt_words
        )
        overlaps = []
        masks = []
        split_idx = [self._asked[item_idx]]
        for field_words, in_excerpt in zip(
            np.split(item_words, split_idx),
            np.split(excerpt_mask, split_idx),
            strict=True,
        ):
            if not len(field_words):
                overlaps.append(None)
                continue
            shared_mask, positions = _find_shared_runs(
                field_words, doc_words, min(self._rule.run_words, len(field_words))
            )
            masks.append(shared_mask | in_excerpt)
            overlaps.append(float(masks[-1].mean()))
            match_positions += positions
        coverage_mask = np.concatenate(masks)
        if not match_positions or coverage_mask.sum() < min(
            self._rule.min_words, len(item_words)
        ):
            return None
        starts, ends = arrays.mask_to_spans(coverage_mask)
        is_excerpt = (ends - starts).max() >= self._rule.excerpt_words
        if is_excerpt or max(filter(None, overlaps)) >= self._rule.min_overlap:
            return *overlaps, min(match_positions), max(match_positions)
        return None


def _find_shared_runs(
    item_words: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, list]:
    """Find the n-grams that occur in both ``item_words`` and ``doc_words``.

    Returns a mask of the covered ``item_words``, and the first and last covered positions in
    ``doc_words`` (an empty list if nothing is shared).
    """
    item_ngrams = arrays.rolling_hashes(item_words, ngram_size)
    doc_ngrams = arrays.rolling_hashes(doc_words, ngram_size)
    positions, _ = arrays.lookup_sorted(np.sort(item_ngrams), doc_ngrams)
    start_mask = np.zeros(len(item_words), bool)
    start_mask[arrays.lookup_sorted(np.sort(doc_ngrams[positions]), item_ngrams)[0]] = (
        True
    )
    return arrays.dilate_mask(start_mask, ngram_size), [
        *positions[:1],
        *(positions[-1:] + ngram_size - 1),
    ]
