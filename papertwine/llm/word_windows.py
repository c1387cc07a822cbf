"""Count the sliding word windows (n-grams) that start at each word of a corpus.

Windows are padded at the end of a text segment. Most occur only once, so one row per window would
be many times the size of the corpus. Instead, windows are packed into lines of text and shuffled
to a *bucket* keyed by their first word. In each bucket, a *PCY filter* of hashed counters (Park,
Chen and Yu, 1995) finds the word at which a window is guaranteed to become infrequent. The window
is padded from that word on, so it aggregates with others that share its prefix. The counters never
underestimate, so the filter is purely an optimization.

A *hot* prefix, such as a stop word, would skew its bucket. Its windows are bucketed by one more
word, and the prefix bypasses the filter. Buckets that are still oversized are not filtered.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, length, lit

from papertwine.functions.numbers import total
from papertwine.llm import arrays
from papertwine.llm.batches import (
    to_binary_array,
    flatten_binary_column,
    group_sorted_batches,
)
from papertwine.llm.texts import arrow_schema, limit_arrow_batch_size, to_record_batch
from papertwine.runtime import MAX_BROADCAST_ROWS, spread, get_parallelism

# Segment delimiters end both a word and its text segment; word separators only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
UNKNOWN_LANGUAGE = "und"
# Words are never empty, so the padding token cannot collide with one.
PAD = ""

# Target size of the input text per bucket.
BUCKET_BYTES = 1 << 22
# A prefix is hot if it occurs at least bucket_bytes / _HOT_PREFIX_SPACING times.
_HOT_PREFIX_SPACING = 48
# Hot prefix detection samples two buckets' worth of text, but at least this fraction of the corpus.
_MIN_SAMPLE_FRACTION = 1 / 4096

_LOWERCASE_TABLE = bytes(range(256)).lower()
_IS_SEGMENT_DELIMITER = bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    byte not in SEGMENT_DELIMITERS + WORD_SEPARATORS for byte in range(256)
)
_PACKED_SCHEMA = "bucket BIGINT, lang BINARY, text BINARY, counts BINARY"


class _WindowCounts(NamedTuple):
    """Dictionary-encoded windows and their counts.

    ``lang`` indexes into ``langs``, and ``leads`` has one column of indices into ``words`` per
    window position. The last entry of ``words`` is the padding token.
    """

    langs: pa.Array
    words: pa.Array
    lang: np.ndarray
    leads: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, longest: int) -> tuple[Self, np.ndarray]:
        """Return one window per word and a mask of the words that end a segment.

        All separators are ASCII, so the text can be tokenized as bytes.
        """
        data, offsets = flatten_binary_column(batch["text"])
        data = data.tobytes()
        starts, ends = arrays.mask_to_spans(
            np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        )
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.translate(_IS_SEGMENT_DELIMITER), bool)
        )
        is_segment_end = (
            np.bincount(
                starts.searchsorted(delimiter_offsets), minlength=len(starts) + 1
            )[1:]
            > 0
        )
        word_bytes = np.frombuffer(
            data.translate(_LOWERCASE_TABLE, SEGMENT_DELIMITERS + WORD_SEPARATORS),
            np.uint8,
        )
        words = to_binary_array(
            word_bytes, arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        leads = [words.indices.to_numpy()]
        while len(leads) < longest:
            leads.append(
                np.where(is_segment_end, len(words.dictionary), np.roll(leads[-1], -1))
            )
        langs = batch["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy().repeat(
            np.diff(starts.searchsorted(offsets))
        )
        vocabulary = pa.concat_arrays([words.dictionary, pa.array([PAD], pa.binary())])
        return (
            cls(
                langs.dictionary,
                vocabulary,
                lang_ids,
                leads,
                np.ones(len(lang_ids), np.int64),
            ),
            is_segment_end,
        )

    @classmethod
    def of_packs(cls, batch: pa.RecordBatch, longest: int) -> Self:
        """Deserialize the output of :meth:`packed`, keeping the first window of each line."""
        windows, is_segment_end = cls.of_texts(batch, longest)
        counts = (
            flatten_binary_column(batch["counts"])[0].view(np.uint32).astype(np.int64)
        )
        return windows.taken(np.roll(is_segment_end, 1))._replace(counts=counts)

    def taken(self, rows: np.ndarray) -> Self:
        """Select or reorder windows using a boolean mask or an index array."""
        leads = [lead[rows] for lead in self.leads]
        return self._replace(
            lang=self.lang[rows], leads=leads, counts=self.counts[rows]
        )

    def folded(self) -> Self:
        """Group identical windows and sum their counts."""
        *group_keys, counts = names = [str(i) for i in range(len(self.leads) + 2)]
        table = pa.table([self.lang, *self.leads, self.counts], names)
        aggregated = table.group_by(group_keys, use_threads=False).aggregate(
            [(counts, "sum")]
        )
        lang_ids, *leads, counts = (
            aggregated[name].to_numpy() for name in (*group_keys, f"{counts}_sum")
        )
        return self._replace(lang=lang_ids, leads=leads, counts=counts)

    def starts(self) -> list[np.ndarray]:
        """Hash each window prefix with its language, returning one array per prefix length."""
        word_hashes = _hash_values(self.words)
        lang_hashes = _hash_values(self.langs)[self.lang]
        prefix_hashes = accumulate(
            self.leads,
            lambda acc, lead: arrays.mix64(acc) + word_hashes[lead],
            initial=lang_hashes,
        )
        return list(prefix_hashes)[1:]

    def packed(self, hot_prefixes: np.ndarray, num_buckets: int) -> list:
        """Serialize to columns with one row per bucket and language, and one line per window."""
        *shorter_prefixes, bucket_key = self.starts()
        for prefix in reversed(shorter_prefixes):
            bucket_key = np.where(_isin(prefix, hot_prefixes), bucket_key, prefix)
        bucket_key = arrays.mix64(bucket_key)
        bucket = (bucket_key % np.uint64(num_buckets)).astype(np.int64)
        order = np.lexsort((bucket_key, bucket * len(self.langs) + self.lang))
        bucket, windows = bucket[order], self.taken(order)
        delimited_words = pc.binary_join_element_wise(self.words[:-1], b"", b" ")
        delimited_words = pa.concat_arrays([delimited_words, self.words[-1:]])
        lines = pc.binary_join_element_wise(
            *map(delimited_words.take, windows.leads), b"\n", b""
        )
        (data, line_offsets), group_offsets = flatten_binary_column(
            lines
        ), arrays.run_offsets(bucket, windows.lang)
        return [
            bucket[group_offsets[:-1]],
            self.langs.take(windows.lang[group_offsets[:-1]]),
            to_binary_array(data, line_offsets[group_offsets]),
            to_binary_array(windows.counts.astype(np.uint32), group_offsets),
        ]

    def sieved(self, hot_prefixes: np.ndarray, min_count: int) -> Self:
        """Apply the PCY filter to a complete bucket.

        Each window is padded from the first word at which its prefix is provably infrequent.
        """
        leads = []
        may_be_frequent = np.ones(len(self.counts), bool)
        for lead, prefix in zip(self.leads, self.starts(), strict=True):
            slots = arrays.top_bits(prefix, len(prefix).bit_length() + 1)
            meets_min_count = np.bincount(slots, self.counts)[slots] >= min_count
            may_be_frequent &= meets_min_count | _isin(prefix, hot_prefixes)
            leads.append(np.where(may_be_frequent, lead, len(self.words) - 1))
        return self._replace(leads=leads)


def count_windows(
    docs: DataFrame, longest: int, min_count: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Count padded windows of ``longest`` words, returning ``lang, w1, ..., count``.

    Every word starts one window. Summing over the windows that start with a phrase gives its exact
    count if it occurs at least ``min_count`` times. Rarer phrases are either exact or absent.
    """
    limit_arrow_batch_size()
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang"),
        concat(coalesce("text", lit("")), lit("\n")).cast("binary").alias("text"),
    )
    size_in_buckets = max(1, texts.agg(total(length("text"))).first()[0] / bucket_bytes)
    num_buckets = int(size_in_buckets) + get_parallelism(docs.sparkSession)
    hot_prefixes = docs.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(
            texts,
            longest,
            max(2 / size_in_buckets, _MIN_SAMPLE_FRACTION),
            bucket_bytes / _HOT_PREFIX_SPACING,
        )
    )
    key_columns = ["lang", *(f"w{n + 1}" for n in range(longest))]
    output_ddl = "".join(f"{name} BINARY, " for name in key_columns) + "count BIGINT"
    packed_schema = arrow_schema(_PACKED_SCHEMA)
    output_schema = arrow_schema(output_ddl)

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, _ = _WindowCounts.of_texts(batch, longest)
            if len(windows.counts):
                yield to_record_batch(
                    windows.folded().packed(hot_prefixes.value, num_buckets),
                    packed_schema,
                )

    def aggregate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in group_sorted_batches(batches, "bucket"):
            for batch, is_complete_bucket in _concat_if_small(
                bucket_batches, 2 * longest * bucket_bytes
            ):
                windows = _WindowCounts.of_packs(batch, longest)
                windows = (
                    windows.sieved(hot_prefixes.value, min_count)
                    if is_complete_bucket
                    else windows
                ).folded()
                decoded = windows.langs.take(windows.lang), *map(
                    windows.words.take, windows.leads
                )
                yield to_record_batch([*decoded, windows.counts], output_schema)

    packed_windows = spread(
        texts.mapInArrow(pack_windows, _PACKED_SCHEMA), "bucket"
    ).sortWithinPartitions("bucket")
    counts = packed_windows.mapInArrow(aggregate_buckets, output_ddl)
    return counts.select(*(col(name).cast("string") for name in key_columns), "count")


def _find_hot_prefixes(
    texts: DataFrame, longest: int, fraction: float, hot_threshold: float
) -> np.ndarray:
    """Return sorted hashes of the prefixes estimated to occur at least ``hot_threshold`` times.

    Counts are estimated from a ``fraction`` of the texts. The result only determines where windows
    are counted, so sampling error does not affect correctness.
    """
    fraction = min(fraction, 1.0)
    ddl = "start BIGINT, count BIGINT"
    schema = arrow_schema(ddl)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = np.concatenate(
                _WindowCounts.of_texts(batch, longest)[0].starts()
            )
            prefixes, counts = np.unique(prefixes.view(np.int64), return_counts=True)
            yield to_record_batch([prefixes[counts > 2], counts[counts > 2]], schema)

    partial_counts = texts.sample(fraction, seed=0).mapInArrow(count_prefixes, ddl)
    counts = partial_counts.groupBy("start").agg(F.sum("count").alias("count"))
    hot_prefixes = counts.filter(col("count") >= fraction * hot_threshold).orderBy(
        desc("count")
    )
    return np.sort(
        hot_prefixes.limit(MAX_BROADCAST_ROWS)
        .toArrow()["start"]
        .to_numpy()
        .view(np.uint64)
    )


def _concat_if_small(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterable[tuple[pa.RecordBatch, bool]]:
    """Concatenate ``batches`` if their text fits in ``max_bytes``; otherwise stream them.

    Each returned batch is paired with a flag that is true if the input fit.
    """
    buffered, total_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        total_bytes += len(flatten_binary_column(batch["text"])[0])
        if total_bytes > max_bytes:
            return ((b, False) for b in chain(buffered, batches))
    return [(pa.concat_batches(buffered), True)]


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_column(values)
    indexed_bytes = arrays.concat_ranges(0, np.diff(offsets)) << 8 | data
    return arrays.segment_sums(arrays.mix64(indexed_bytes), offsets, np.uint64)


def _isin(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (
        np.bincount(arrays.lookup_sorted(table, hashes)[0], minlength=len(hashes)) > 0
    )
