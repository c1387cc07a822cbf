"""Corpus-wide counts of hashed features per document class."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from papertwine.llm.texts import (
    TextBatch,
    arrow_schema,
    limit_arrow_batch_size,
    to_list_array,
    to_record_batch,
    iter_text_batches,
)

MAX_CLASSES = 512
_PAGE_CELLS = 1024
_PAGES_SCHEMA = "label STRING, page INT, counts ARRAY<BIGINT>"


def count_features(
    labelled_df: DataFrame,
    extract_features: Callable[[TextBatch], Iterable[np.ndarray]],
    hash_bits: int,
) -> dict[str, np.ndarray]:
    """Count occurrences of ``2 ** hash_bits`` hashed features in ``text``, per ``label``.

    Each task pre-aggregates into local histograms, so label skew adds no cost. The histograms are
    then split into pages, which are summed across the cluster. Only the totals are collected to
    the driver, for at most ``MAX_CLASSES`` labels. Rows with a null label are ignored.
    """
    limit_arrow_batch_size()
    schema = arrow_schema(_PAGES_SCHEMA)
    num_buckets = 1 << hash_bits
    page_size = min(_PAGE_CELLS, num_buckets)

    def build_page_batch(
        labels: list[str], pages: list[int], counts: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.arange(len(pages) + 1) * page_size
        return to_record_batch([labels, pages, to_list_array(counts, offsets)], schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                for _, texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    for buckets in extract_features(texts):
                        np.add.at(histograms[label], buckets, 1)
        pages = list(range(num_buckets // page_size))
        for label, histogram in histograms.items():
            yield build_page_batch([label] * len(pages), pages, histogram)

    def sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(page_size, np.int64))
        for batch in batches:
            for label, page, counts in _iter_pages(batch, page_size):
                totals[label, page] += counts
        if totals:
            labels, pages = map(list, zip(*totals, strict=True))
            yield build_page_batch(labels, pages, np.concatenate(list(totals.values())))

    df = labelled_df.select("label", "text").filter("label IS NOT NULL")
    if df.select("label").distinct().count() > MAX_CLASSES:
        raise ValueError(f"cannot count features for more than {MAX_CLASSES} classes")
    pages = (
        df.mapInArrow(count_partition, _PAGES_SCHEMA)
        .repartition("label", "page")
        .mapInArrow(sum_pages, _PAGES_SCHEMA)
    )
    histograms = defaultdict(lambda: np.zeros(num_buckets, np.int64))
    for batch in pages.toArrow().to_batches():
        for label, page, counts in _iter_pages(batch, page_size):
            histograms[label][page * page_size : (page + 1) * page_size] = counts
    return dict(sorted(histograms.items()))


def _iter_pages(
    batch: pa.RecordBatch, page_size: int
) -> Iterator[tuple[str, int, np.ndarray]]:
    counts = batch["counts"].flatten().to_numpy().reshape(-1, page_size)
    return zip(
        batch["label"].to_pylist(), batch["page"].to_pylist(), counts, strict=True
    )
