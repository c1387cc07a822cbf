"""Exact substring deduplication using distributed suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A corpus-wide suffix array would not fit on one
machine, so the text is partitioned into small buckets that co-locate identical windows:

1. Documents are hash-partitioned into *shards*. This is the only shuffle of the full text.
2. Each window has an *anchor* (minimizer): the minimum hash of its fixed-length substrings,
   shared with about ten adjacent windows. Each shard emits its distinct anchors.
3. An anchor found in multiple documents is assigned the same bucket as the anchors next to its
   first occurrence. Long duplicates are thus shuffled as long *fragments*, and unique text is
   not shuffled again.
4. Each bucket builds a suffix array over its fragments. Identical windows are adjacent entries
   with a long common prefix, and all occurrences outside the earliest document are duplicates.
5. To handle skew, hot anchors are salted across as many buckets as needed. The earliest windows
   in each salted bucket are repartitioned by window hash and sorted in a second pass.
6. The duplicate spans are shuffled back to their source shards and removed.

Hashes only determine where bytes are compared, so collisions affect runtime but not correctness.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertwine.llm import arrays
from papertwine.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN
from papertwine.llm.suffix_array import build_lcp_array, build_suffix_array
from papertwine.llm.texts import arrow_schema, to_list_array
from papertwine.runtime import spread

_PACKED_ANCHORS_SCHEMA = "shard INT, key_range INT, anchors BINARY"
# Rows with a body are fragments to sort. Rows without are resolved spans to return to their shard.
_FRAGMENTS_SCHEMA = "bucket INT, shard INT, doc_id BIGINT, start BIGINT, end BIGINT, body BINARY, is_split BOOLEAN"
_RESULT_SCHEMA = (
    "n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)
_ANCHOR_DTYPE = np.dtype(
    [("key", "<u4"), ("bucket", "<u4"), ("load", "<u4"), ("is_shared", "?")]
)

# Anchor length as a fraction of the window. Higher values give more anchors but fewer chance matches.
_ANCHOR_FRACTION = 0.64
# Anchors that first occur within the same chunk of this size share a bucket.
_CHUNK_BYTES = 256
_HASH_BATCH_SIZE = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizes that control per-task memory use. These do not affect the results.

    ``shard_bytes`` and ``bucket_bytes`` are corpus bytes per shard and per bucket. An anchor is
    salted across buckets when it occurs more than ``split_above`` times.
    """

    shard_bytes: int = 8 << 20
    bucket_bytes: int = 2 << 20
    split_above: int = 1 << 14


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Find duplicate spans and return ``doc_id, n_bytes, spans, kept`` for each row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by a window that also occurs in the
    original text of a document with a smaller ``doc_id``; ``kept`` holds the remaining bytes.
    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same
    id are not deduplicated against each other, so duplicate rows get identical results. Null ids
    sort last. Other columns are ignored, and empty input gives empty output.
    """
    return _remove_repeated_spans(
        docs, ["doc_id"], min_bytes, config, whole_characters=False
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats`, expanded to character boundaries.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain. All others,
    including null and empty ones, pass through unchanged. Only the document columns are returned.
    """
    flagged_docs = docs.select(*DOCUMENT_COLUMNS, isnull("text").alias("is_null"))
    passthrough_cols = [name for name in flagged_docs.columns if name != "text"]
    text = col("kept").cast("string")
    is_unchanged = size("spans") == 0
    return (
        _remove_repeated_spans(
            flagged_docs, passthrough_cols, min_bytes, config, whole_characters=True
        )
        .where(is_unchanged | text.rlike(WORD_PATTERN))
        .withColumn("text", when(~col("is_null"), text))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length(text))
        )
        .select(DOCUMENT_COLUMNS)
    )


def _remove_repeated_spans(
    docs: DataFrame,
    passthrough_cols: list[str],
    min_bytes: int,
    config: PartitionConfig,
    whole_characters: bool,
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    encoded = docs.select(
        *passthrough_cols, coalesce("text", lit("")).cast("binary").alias("body")
    )
    total_bytes = (
        encoded.select(F.sum(length("body") + lit(16).cast("long"))).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    result_schema = StructType(
        encoded.drop("body").schema.fields + StructType.fromDDL(_RESULT_SCHEMA).fields
    )
    job = _DedupJob(
        min_bytes=min_bytes,
        whole_characters=whole_characters,
        shard_count=max(2 * parallelism, math.ceil(total_bytes / config.shard_bytes)),
        bucket_count=max(2 * parallelism, math.ceil(total_bytes / config.bucket_bytes)),
        split_above=config.split_above,
        parcels=arrow_schema(_PACKED_ANCHORS_SCHEMA),
        fragments=arrow_schema(_FRAGMENTS_SCHEMA),
        result=to_arrow_schema(result_schema),
    )

    def group_by(df: DataFrame, key: str):
        return spread(df, key).groupBy(key)

    # Three stages read the shards. Within a single plan, Spark reuses the shuffle exchange.
    shard_id = pmod(xxhash64("doc_id", "body"), lit(job.shard_count)).cast("int")
    shards = group_by(encoded.withColumn("shard", shard_id), "shard")
    anchors = shards.applyInArrow(
        lambda rows: job.list_anchors(rows), _PACKED_ANCHORS_SCHEMA
    )
    shared_anchors = group_by(anchors, "key_range").applyInArrow(
        lambda rows: job.place_anchors(rows), _PACKED_ANCHORS_SCHEMA
    )
    fragments = shards.cogroup(group_by(shared_anchors, "shard")).applyInArrow(
        lambda rows, packed_anchors: job.cut_fragments(rows, packed_anchors),
        _FRAGMENTS_SCHEMA,
    )
    for _ in range(2):
        fragments = group_by(fragments, "bucket").applyInArrow(
            lambda rows: job.sort_bucket(rows), _FRAGMENTS_SCHEMA
        )
    return shards.cogroup(
        group_by(fragments.select("shard", "start", "end"), "shard")
    ).applyInArrow(lambda rows, spans: job.cut_spans(rows, spans), result_schema)


class _Shard(NamedTuple):
    """A shard's concatenated texts, in an order that is deterministic across task retries."""

    number: int
    rows: pa.Table
    text: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Shard:
        rows = rows.sort_by([("doc_id", "ascending"), ("body", "ascending")])
        return cls(
            rows["shard"][0].as_py(), rows, *_flatten_binary_column(rows["body"])
        )

    def lots(self, positions: np.ndarray) -> np.ndarray:
        """Hash each position, seeded with the shard number."""
        return arrays.mix64(positions + (self.number << 32))


@dataclass(frozen=True)
class _DedupJob:
    """Per-group implementations of the stages described in the module docstring."""

    min_bytes: int
    whole_characters: bool
    shard_count: int
    bucket_count: int
    split_above: int
    parcels: pa.Schema
    fragments: pa.Schema
    result: pa.Schema

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a shard's distinct anchors, each with its load and a candidate bucket."""
        shard = _Shard.of(rows)
        keys, starts, ends = self._anchor_runs(shard)
        order = np.argsort(keys)
        group_starts = arrays.run_offsets(keys[order])[:-1]
        keys = keys[order[group_starts]]
        doc_indices = arrays.segment_ids_at(shard.bounds, starts)[order]
        chunk_ids = np.minimum.reduceat(starts[order], group_starts) // _CHUNK_BYTES
        anchors = np.empty(len(keys), _ANCHOR_DTYPE)
        anchors["key"] = keys
        anchors["bucket"] = shard.lots(chunk_ids) % self.bucket_count
        anchors["load"] = np.add.reduceat(
            1 + (ends - starts)[order] // self.min_bytes, group_starts
        )
        first_doc = np.minimum.reduceat(doc_indices, group_starts)
        anchors["is_shared"] = first_doc < np.maximum.reduceat(
            doc_indices, group_starts
        )
        return self._pack(np.full(len(keys), shard.number), keys >> 32, anchors)

    def place_anchors(self, packed_anchors: pa.Table) -> pa.Table:
        """Return, per shard, the bucket and total load of anchors found in multiple documents."""
        packed_anchors = packed_anchors.sort_by("shard")
        anchors, counts = _unpack_anchors(packed_anchors)
        sorted_keys = np.sort(
            anchors["key"].astype(np.int64) << 32 | np.arange(len(anchors))
        )
        order = sorted_keys & 0xFFFFFFFF
        group_bounds = arrays.run_offsets(sorted_keys >> 32)
        sizes = np.diff(group_bounds)
        merged_anchors = anchors.take(order[group_bounds[:-1]])
        loads = arrays.segment_sums(anchors["load"][order], group_bounds, np.int64)
        merged_anchors["load"] = np.minimum(loads, np.iinfo(np.uint32).max)
        shared = np.flatnonzero(merged_anchors["is_shared"] | (sizes > 1))
        source_indices = order[
            arrays.concat_ranges(group_bounds[shared], sizes[shared])
        ]
        shard_order = np.argsort(source_indices)
        shard_ids = np.repeat(packed_anchors["shard"].to_numpy(), counts)[
            source_indices[shard_order]
        ]
        assignments = merged_anchors.take(np.repeat(shared, sizes[shared])[shard_order])
        return self._pack(
            shard_ids,
            np.full(len(shard_ids), packed_anchors["key_range"][0].as_py()),
            assignments,
        )

    def cut_fragments(self, rows: pa.Table, packed_anchors: pa.Table) -> pa.Table:
        """Extract the text around a shard's shared anchors as fragments, each with one bucket."""
        shard = _Shard.of(rows)
        packed_anchors = packed_anchors.sort_by("key_range")
        anchors, counts = _unpack_anchors(packed_anchors)
        key_ranges = np.repeat(
            packed_anchors["key_range"].to_numpy().astype(np.uint64), counts
        )
        keys, starts, ends = self._anchor_runs(shard)
        matched, anchor_indices = arrays.lookup_sorted(
            key_ranges << 32 | anchors["key"], keys
        )
        starts = starts[matched]
        ends = ends[matched]
        anchors = anchors.take(anchor_indices)

        # Round up to a power of two so adjacent anchors with similar loads are salted the same way.
        load_ratios = np.maximum(anchors["load"] / self.split_above, 1)
        n_splits = np.exp2(np.ceil(np.log2(load_ratios))).astype(np.uint64)
        salt = shard.lots(starts // (8 * _CHUNK_BYTES)) % n_splits
        buckets = (anchors["bucket"] + salt) % self.bucket_count
        skipped_bytes = starts - arrays.lengths_to_offsets(ends - starts)[:-1]
        fragment_bounds = arrays.run_offsets(buckets, n_splits > 1, skipped_bytes)
        first_runs = fragment_bounds[:-1]
        starts = starts[first_runs]
        ends = ends[fragment_bounds[1:] - 1] + self.min_bytes - 1
        doc_ids = (
            shard.rows["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        )
        columns = {
            "bucket": buckets[first_runs],
            "shard": np.full(len(first_runs), shard.number),
            "doc_id": doc_ids[arrays.segment_ids_at(shard.bounds, starts)],
            "start": starts,
            "end": ends,
            "body": _slice_bytes(shard.text, starts, ends),
            "is_split": n_splits[first_runs] > 1,
        }
        return pa.table(columns, schema=self.fragments)

    def sort_bucket(self, rows: pa.Table) -> pa.Table:
        """Return a bucket's duplicate spans and windows that may occur earlier in other buckets."""
        resolved = rows.filter(pc.is_null(rows["body"]))
        fragments = rows.filter(pc.is_valid(rows["body"]))
        if not len(fragments):
            return resolved
        text, bounds = _flatten_binary_column(fragments["body"])
        is_window = arrays.valid_window_mask(bounds, self.min_bytes)
        suffixes = build_suffix_array(text, self.min_bytes)
        suffixes = suffixes[is_window[suffixes]]
        group_starts = np.flatnonzero(
            build_lcp_array(text, suffixes, self.min_bytes) < self.min_bytes
        )
        doc_ranks = np.unique(fragments["doc_id"].to_numpy(), return_inverse=True)[
            1
        ].astype(np.int32)
        doc_ranks = np.repeat(doc_ranks, np.diff(bounds))[suffixes]
        min_ranks = np.minimum.reduceat(doc_ranks, group_starts)
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[
            suffixes[
                doc_ranks
                > np.repeat(min_ranks, np.diff(group_starts, append=len(suffixes)))
            ]
        ] = True

        starts, ends = arrays.mask_to_spans(is_duplicate)
        spans = _build_span_rows(fragments, bounds, starts, ends + self.min_bytes - 1)
        is_split = np.repeat(fragments["is_split"].to_numpy(), np.diff(bounds))
        starts = np.flatnonzero(is_window & is_split & ~is_duplicate)
        ends = starts + self.min_bytes
        unresolved = _build_span_rows(fragments, bounds, starts, ends)
        if len(starts):
            hashes = arrays.mix64(arrays.rolling_hashes(text, self.min_bytes)[starts])
            unresolved |= {
                "bucket": hashes % self.bucket_count,
                "body": _slice_bytes(text, starts, ends),
            }
        tables = [
            pa.table(columns, schema=self.fragments) for columns in (spans, unresolved)
        ]
        return pa.concat_tables(
            [resolved.cast(self.fragments), *tables]
        ).combine_chunks()

    def cut_spans(self, rows: pa.Table, spans: pa.Table) -> pa.Table:
        """Merge overlapping or adjacent spans in each of a shard's documents and remove them."""
        shard = _Shard.of(rows)
        starts = np.sort(spans["start"].to_numpy())
        ends = np.sort(spans["end"].to_numpy())
        doc_indices = arrays.segment_ids_at(shard.bounds, starts)
        if self.whole_characters:
            is_continuation = np.append(shard.text & 0xC0 == 0x80, False)
            is_continuation[shard.bounds] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        group_ids = np.cumsum(starts > np.roll(ends, 1))
        group_bounds = arrays.run_offsets(doc_indices, group_ids)
        starts = starts[group_bounds[:-1]]
        ends = ends[group_bounds[1:] - 1]
        doc_indices = doc_indices[group_bounds[:-1]]

        span_bounds = np.searchsorted(doc_indices, np.arange(len(shard.bounds)))
        doc_starts = shard.bounds[doc_indices]
        span_structs = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        retained_bytes = shard.text[
            ~arrays.spans_to_mask(starts, ends, len(shard.text))
        ]
        retained_bounds = (
            shard.bounds - arrays.lengths_to_offsets(ends - starts)[span_bounds]
        )
        columns = [
            *shard.rows.drop_columns(["body", "shard"]).columns,
            np.diff(shard.bounds),
            to_list_array(span_structs, span_bounds),
            _to_binary_array(retained_bytes, retained_bounds),
        ]
        return pa.table(columns, schema=self.result)

    def _anchor_runs(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, starts and ends of runs of consecutive windows sharing an anchor.

        A key's upper 32 bits are its key range, and the lower 32 identify it within that range.
        """
        anchor_bytes = round(_ANCHOR_FRACTION * self.min_bytes)
        is_window = arrays.valid_window_mask(shard.bounds, self.min_bytes)
        keys = [np.empty(0, np.uint64)]
        starts = [np.empty(0, int)]
        ends = [np.empty(0, int)]
        for offset in range(0, len(shard.text), _HASH_BATCH_SIZE):
            batch = shard.text[offset : offset + _HASH_BATCH_SIZE + self.min_bytes - 1]
            hashes = arrays.rolling_hashes(batch, anchor_bytes) | 1
            minimizers = arrays.rolling_min(hashes, self.min_bytes - anchor_bytes + 1)
            minimizers[~is_window[offset : offset + len(minimizers)]] = 0
            run_bounds = arrays.run_offsets(minimizers)
            valid_runs = np.flatnonzero(minimizers[run_bounds[:-1]])
            anchor_hashes = arrays.mix64(minimizers[run_bounds[valid_runs]])
            keys.append(
                (anchor_hashes >> 32) % self.shard_count << 32
                | anchor_hashes & 0xFFFFFFFF
            )
            starts.append(run_bounds[valid_runs] + offset)
            ends.append(run_bounds[valid_runs + 1] + offset)
        return np.concatenate(keys), np.concatenate(starts), np.concatenate(ends)

    def _pack(
        self, shard_ids: np.ndarray, key_ranges: np.ndarray, anchors: np.ndarray
    ) -> pa.Table:
        """Serialize anchors into one row per (shard, key range) pair."""
        bounds = arrays.run_offsets(shard_ids, key_ranges)
        packed = _to_binary_array(
            anchors.view(np.uint8), bounds * _ANCHOR_DTYPE.itemsize
        )
        return pa.table(
            [shard_ids[bounds[:-1]], key_ranges[bounds[:-1]], packed],
            schema=self.parcels,
        )


def _build_span_rows(
    fragments: pa.Table, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Build resolved span rows, converting bucket-relative offsets to shard-relative offsets."""
    indices = arrays.segment_ids_at(bounds, starts)
    shift = fragments["start"].to_numpy()[indices] - bounds[indices]
    return {
        name: fragments[name].to_numpy()[indices]
        for name in ("bucket", "shard", "doc_id")
    } | {
        "start": starts + shift,
        "end": ends + shift,
        "body": pa.nulls(len(indices), pa.binary()),
        "is_split": np.zeros(len(indices), bool),
    }


def _unpack_anchors(packed_anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = _flatten_binary_column(packed_anchors["anchors"])
    return data.view(_ANCHOR_DTYPE), np.diff(bounds) // _ANCHOR_DTYPE.itemsize


def _flatten_binary_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.cast(pa.large_binary()).combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _slice_bytes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = text.tobytes()
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
