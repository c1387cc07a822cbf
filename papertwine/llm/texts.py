"""Vectorized text processing on arrays of code points and word spans, in cache-sized batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from unicodedata import category, name

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertwine.llm import arrays
from papertwine.runtime import set_conf_if_unset

BATCH_BYTES = 1 << 22
GROUP_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 32
_HASH_BATCH_SIZE = 1 << 15
# Position multiplier for word hashing, larger than any code point.
_PLACE = 1 << 21
# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HALFWIDTH KATAKANA",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
)


class WordSpans(NamedTuple):
    """The words of a text batch as spans of ``codes``, with per-text word offsets in ``bounds``."""

    codes: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word by summing its hashed (position, character) pairs."""
        lengths = self.ends - self.starts
        hashes = np.empty(len(lengths), np.uint64)
        for start, end in arrays.batches_by_cost(lengths, _HASH_BATCH_SIZE):
            offsets = arrays.lengths_to_offsets(lengths[start:end])
            steps = np.full(offsets[-1], _PLACE)
            steps[offsets[1:-1]] = (1 - lengths[start : end - 1]) * _PLACE
            span = slice(self.starts[start], self.ends[end - 1])
            encoded_pairs = np.cumsum(steps) + self.codes[span][self.inside[span]]
            hashes[start:end] = np.add.reduceat(
                arrays.mix64(encoded_pairs), offsets[:-1]
            )
        return hashes


class TextBatch:
    """A batch of texts concatenated into one string, each terminated by a newline.

    Nulls are treated as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        encoded = column.cast(pa.large_binary()).to_pylist()
        self.each = [(text or b"").decode(errors="replace") for text in encoded]
        self.joined = "\n".join([*self.each, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.bounds = arrays.lengths_to_offsets([len(text) + 1 for text in self.each])

    def __len__(self) -> int:
        return len(self.each)

    def translate(
        self, convert: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map characters through a lookup table, calling ``convert`` once per distinct character."""
        alphabet = np.union1d(np.arange(128), self.codes[self.codes >= 128])
        table = np.zeros(alphabet[-1] + 1, dtype)
        table[alphabet] = [convert(chr(code)) for code in alphabet.tolist()]
        return table.take(self.codes)

    def words(self) -> WordSpans:
        """Split on ASCII whitespace, without normalization."""
        return self._runs(
            self.codes, (self.codes != 32) & ((self.codes < 9) | (self.codes > 13))
        )

    def terms(self) -> WordSpans:
        """Return lowercased runs of letters, marks and digits."""
        folded = self.translate(lambda char: fold_case(char, "LMN"))
        return self._runs(folded, folded != 0)

    def tokens(self) -> WordSpans:
        """Tokenize like :meth:`terms`, but with one token per letter in scripts without spaces."""
        terms = self.terms()
        is_unspaced = self.translate(
            lambda char: name(char, "").startswith(_UNSPACED_SCRIPTS), bool
        )
        if not is_unspaced.any():
            return terms
        letters = np.flatnonzero(is_unspaced & terms.inside)
        starts, ends = arrays.mask_to_spans(terms.inside & ~is_unspaced)
        starts = np.sort(np.append(starts, letters))
        ends = np.sort(np.append(ends, letters + 1))
        return terms._replace(
            starts=starts, ends=ends, bounds=np.searchsorted(starts, self.bounds)
        )

    def _runs(self, codes: np.ndarray, word_mask: np.ndarray) -> WordSpans:
        starts, ends = arrays.mask_to_spans(word_mask)
        return WordSpans(
            codes, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )


def fold_case(char: str, categories: str) -> int:
    """Return the lowercase code point, or 0 if its Unicode category is not in ``categories``."""
    return ord(char.lower()[0]) if category(char)[0] in categories else 0


def iter_text_batches(column: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield consecutive texts in batches of about ``GROUP_BYTES``, never splitting a text."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    for start, end in arrays.batches_by_cost(sizes, GROUP_BYTES):
        yield slice(start, end), TextBatch(column[start:end])


def limit_arrow_batch_size() -> None:
    """Default Arrow batches to a few megabytes, since both the JVM and Python buffer a batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_conf_if_unset(SparkSession.active(), conf_key, str(BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from NumPy arrays, Arrow arrays or lists."""
    return pa.record_batch(list(columns), schema=schema)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def apply_text_udf(
    func: Callable[[TextBatch], Sequence], ddl: str, text: Column
) -> Column:
    """Apply ``func`` to text batches as an Arrow UDF, returning a struct with schema ``ddl``."""
    limit_arrow_batch_size()
    schema = arrow_schema(ddl)

    def analyze(column: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts), schema)
            for _, texts in iter_text_batches(column)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not run it for a filter and again after it.
    return arrow_udf(analyze, StructType.fromDDL(ddl)).asNondeterministic()(text)
