"""Quality filtering using repetition heuristics and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the
buckets is fitted on trusted documents and one on the full raw corpus (Xie et al., "Data selection
for language models via importance resampling", 2023). A document's score is the mean log ratio of
its n-grams: near zero for text resembling the trusted set, and strongly negative for text found
only in the raw corpus. The same threshold applies to every document; there is no sampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from papertwine.llm import arrays
from papertwine.llm.histograms import count_features
from papertwine.llm.texts import TextBatch, apply_text_udf
from papertwine.runtime import broadcast_if_small, materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# To pass, a document's n-grams must on average be at least 75% as likely in trusted as in raw text.
MIN_LOG_RATIO = math.log(0.75)

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,"
    " n_repeat_words BIGINT, log_ratio DOUBLE"
)


@dataclass(frozen=True)
class QualityModel:
    """Trusted-to-raw log probability ratios for ``2 ** bits`` hash buckets."""

    log_ratios: np.ndarray
    bits: int

    def measure(self, texts: TextBatch) -> list[np.ndarray]:
        """Compute the heuristic metrics and mean log ratio for each text."""
        words = texts.words()
        n_words = np.diff(words.bounds)
        ngrams = arrays.ngram_hashes(words.hashes(), words.bounds, REPEAT_WINDOW)
        ratios = sum(
            self.log_ratios[arrays.top_bits(hashes, self.bits)] for hashes in ngrams[:2]
        )
        symbol_positions = np.flatnonzero(texts.translate(SYMBOLS.__contains__, bool))
        return [
            n_words,
            arrays.segment_sums(words.ends - words.starts, words.bounds, np.int64),
            np.diff(np.searchsorted(symbol_positions, texts.bounds)),
            [_count_duplicate_lines(text) for text in texts.each],
            _count_repeated_words(ngrams[-1], words.bounds),
            arrays.segment_sums(ratios, words.bounds) / np.maximum(2 * n_words, 1),
        ]


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, bits: int = 18, smoothing: float = 4.0
) -> QualityModel:
    """Fit the model with ``docs`` as the raw corpus and those in ``trusted_ids`` as the target.

    Additive smoothing adds ``smoothing`` to each trusted bucket and a proportional amount to each
    raw bucket, so rare n-grams have little effect. With no trusted words, all log ratios are zero.
    """
    trusted = materialize(trusted_ids.select("doc_id").distinct())
    trusted = broadcast_if_small(trusted.withColumn("label", lit("trusted")))
    labelled = docs.select("doc_id", "text").join(trusted, "doc_id", "left")

    def hash_features(texts: TextBatch) -> list[np.ndarray]:
        words = texts.words()
        ngrams = arrays.ngram_hashes(words.hashes(), words.bounds, 2)
        return [arrays.top_bits(hashes, bits) for hashes in ngrams]

    counts = count_features(labelled.fillna({"label": "other"}), hash_features, bits)
    target_counts = counts.get("trusted", np.zeros(1 << bits))
    raw_counts = target_counts + counts.get("other", 0)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = (target_counts + smoothing) / (expected_counts + smoothing)
    return QualityModel(np.log(ratios).astype(np.float32), bits)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return quality metrics and a keep/reject flag for each row of ``docs``.

    The output has ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a 5-gram
    repeated within the text), ``base_failed`` (too few words or too much repetition), ``kept``
    (passes the heuristics and meets ``threshold``) and ``log_ratio``. Null and empty texts get
    all-zero metrics and fail. Rows are scored independently, regardless of id; other columns are
    ignored.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    metrics = apply_text_udf(model.measure, _METRICS_SCHEMA, col("text")).alias(
        "measures"
    )
    metrics_df = docs.select("doc_id", metrics).select("doc_id", "measures.*")
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count_repeated_words(window_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(arrays.valid_window_mask(bounds, REPEAT_WINDOW))
    keys = (window_hashes + arrays.segment_ids(bounds).view(np.uint64))[starts]
    sorted_keys = np.sort(keys)
    repeated, _ = arrays.lookup_sorted(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys
    )
    start_mask = np.zeros(len(window_hashes), bool)
    start_mask[starts[repeated]] = True
    return arrays.segment_sums(
        arrays.dilate_mask(start_mask, REPEAT_WINDOW), bounds, np.int64
    )
