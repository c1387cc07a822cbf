"""Helpers for grouping streamed Arrow batches by key and converting to and from flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from papertwine.llm import arrays


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator over its batches, for a partition sorted by ``key_cols``."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy(zero_copy_only=False) for name in key_cols]
            for start, end in pairwise(arrays.run_offsets(*columns).tolist()):
                yield tuple(column[start].item() for column in columns), batch[
                    start:end
                ]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged numeric array to an Arrow binary array with one value per segment."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
